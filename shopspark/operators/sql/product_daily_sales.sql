-- Per product and UTC order day of the last 30 days: realised units and revenue.
SELECT l.product_id, CAST(o.created_at AT TIME ZONE 'UTC' AS DATE) AS date, CAST(sum(l.quantity) AS BIGINT) AS sold,
       CAST(sum(l.price * l.quantity) AS DECIMAL(20,2)) AS revenue
FROM purchase_lines l JOIN purchases o ON o.id = l.order_id
WHERE o.status IN ('delivered', 'completed') AND o.created_at >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 30 DAY
GROUP BY 1, 2
