-- First page (20) of accounts by realised spend.
WITH per_user AS (
  SELECT user_id, count(*) AS n, CAST(sum(total_amount) AS DECIMAL(20,2)) AS spent, max(created_at) AS last_at
  FROM purchases WHERE status IN ('delivered', 'completed') GROUP BY user_id),
rows AS (
  SELECT a.id, a.name, a.email, coalesce(u.n, 0) AS total_orders, u.spent AS total_spent,
         CAST(u.spent AS DOUBLE) / u.n AS avg_order_value, u.last_at AS last_order_date
  FROM accounts a LEFT JOIN per_user u ON u.user_id = a.id)
SELECT row_number() OVER (ORDER BY total_spent DESC NULLS LAST, id) AS rank, id, name, email,
       CAST(total_orders AS BIGINT) AS total_orders, total_spent, avg_order_value, last_order_date,
       (SELECT count(*) FROM accounts) AS total_items
FROM rows ORDER BY total_spent DESC NULLS LAST, id LIMIT 20
