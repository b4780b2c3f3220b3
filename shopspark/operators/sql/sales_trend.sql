-- Realised orders and revenue per UTC day over the last 30 days.
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS order_count,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM purchases
WHERE status IN ('delivered', 'completed') AND created_at >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 30 DAY
GROUP BY 1
