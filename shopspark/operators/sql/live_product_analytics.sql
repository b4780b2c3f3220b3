-- Per product and order day of the last 30 days: realised units and revenue, with active review figures.
WITH s AS (
  SELECT l.product_id, CAST(o.created_at AT TIME ZONE 'UTC' AS DATE) AS date, CAST(sum(l.quantity) AS BIGINT) AS sold,
         CAST(sum(l.price * l.quantity) AS DECIMAL(20,2)) AS revenue
  FROM (SELECT DISTINCT ON (id) * FROM purchase_lines) l JOIN purchases o ON o.id = l.order_id
  WHERE o.status IN ('delivered', 'completed') AND o.created_at >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 30 DAY
  GROUP BY 1, 2),
r AS (
  SELECT p.id AS product_id, count(r.id) AS total_reviews, CAST(sum(r.rating) AS DOUBLE) / count(r.id) AS avg_rating
  FROM products p LEFT JOIN reviews r ON r.product_id = p.id AND r.is_active GROUP BY p.id)
SELECT s.product_id, s.date, s.sold, s.revenue, r.total_reviews, r.avg_rating FROM s LEFT JOIN r ON r.product_id = s.product_id
