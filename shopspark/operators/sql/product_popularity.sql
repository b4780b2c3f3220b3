-- Popularity per active product: 10 x realised units of 90 days + 5 x active reviews + 20 x rating.
WITH u AS (
  SELECT l.product_id, sum(l.quantity) AS units FROM purchase_lines l JOIN purchases o ON o.id = l.order_id
  WHERE o.status IN ('delivered', 'completed') AND o.created_at >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 90 DAY
  GROUP BY l.product_id),
r AS (SELECT product_id, count(*) AS n FROM reviews WHERE is_active GROUP BY product_id)
SELECT p.id AS product_id,
       CAST(10 * coalesce(u.units, 0) + 5 * coalesce(r.n, 0) + 20 * coalesce(p.average_rating, 0) AS DECIMAL(38,2)) AS popularity_score
FROM products p LEFT JOIN u ON u.product_id = p.id LEFT JOIN r ON r.product_id = p.id
WHERE coalesce(p.is_active, true)
