-- Active products with category, booked units and revenue, and mean active rating.
WITH sales AS (
  SELECT l.product_id, sum(l.quantity) AS units, sum(l.price * l.quantity) AS revenue
  FROM purchase_lines l JOIN purchases o ON o.id = l.order_id
  WHERE o.status IN ('processing', 'shipped', 'delivered', 'completed') GROUP BY l.product_id),
revs AS (SELECT product_id, CAST(sum(rating) AS DOUBLE) / count(*) AS avg_rating FROM reviews WHERE is_active GROUP BY product_id)
SELECT p.id, p.name, p.price, p.stock, c.name AS category, CAST(coalesce(s.units, 0) AS BIGINT) AS units_sold,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(38,2)) AS total_revenue, coalesce(r.avg_rating, 0.0) AS avg_rating
FROM products p LEFT JOIN categories c ON c.id = p.category_id LEFT JOIN sales s ON s.product_id = p.id
LEFT JOIN revs r ON r.product_id = p.id WHERE p.is_active
