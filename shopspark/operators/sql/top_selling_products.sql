-- Ten best-selling active products by realised units.
WITH sold AS (
  SELECT l.product_id, CAST(sum(l.quantity) AS BIGINT) AS total_sold
  FROM purchase_lines l JOIN purchases o ON o.id = l.order_id
  WHERE o.status IN ('delivered', 'completed') GROUP BY l.product_id)
SELECT CAST(row_number() OVER (ORDER BY s.total_sold DESC, p.id) AS INT) AS rank, p.id AS product_id, p.name, p.price,
       s.total_sold
FROM sold s JOIN products p ON p.id = s.product_id WHERE p.is_active
ORDER BY s.total_sold DESC, p.id LIMIT 10
