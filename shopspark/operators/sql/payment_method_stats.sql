-- Per payment method over 30 days: realised order count and value.
WITH agg AS (
  SELECT payment_method, count(*) AS usage_count, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_amount
  FROM purchases
  WHERE status IN ('delivered', 'completed') AND created_at >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 30 DAY
  GROUP BY payment_method)
SELECT payment_method, CAST(row_number() OVER (ORDER BY usage_count DESC, payment_method NULLS FIRST) AS INT) AS rank,
       usage_count, total_amount
FROM agg
