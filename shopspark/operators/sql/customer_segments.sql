-- Buyers of one year split into new, returning and loyal.
WITH per_user AS (
  SELECT user_id, count(*) AS n, sum(total_amount) AS spent FROM purchases
  WHERE status IN ('delivered', 'completed') AND created_at >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 365 DAY
  GROUP BY user_id)
SELECT CASE WHEN n = 1 THEN 'new' WHEN n <= 5 THEN 'returning' ELSE 'loyal' END AS customer_type,
       count(*) AS customer_count, CAST(sum(spent) AS DOUBLE) / count(*) AS avg_spent
FROM per_user GROUP BY 1
