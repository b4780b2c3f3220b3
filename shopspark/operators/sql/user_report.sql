-- Every account with booked order count, spend and mean order value (zeros when none).
WITH per_user AS (
  SELECT user_id, count(*) AS n, sum(total_amount) AS spent FROM purchases
  WHERE status IN ('processing', 'shipped', 'delivered', 'completed') GROUP BY user_id)
SELECT a.id, a.name, a.email, a.created_at AS joined_date, CAST(coalesce(u.n, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(u.spent, 0) AS DECIMAL(20,2)) AS total_spent, coalesce(CAST(u.spent AS DOUBLE) / u.n, 0.0) AS avg_order_value
FROM accounts a LEFT JOIN per_user u ON u.user_id = a.id
