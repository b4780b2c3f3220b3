-- Search page for 'kettle', rating at least 3, by realised units sold.
WITH m AS (
  SELECT * FROM products
  WHERE is_active AND (contains(strip_accents(lower(nfc_normalize(name))), 'kettle')
     OR contains(strip_accents(lower(nfc_normalize(description))), 'kettle')
     OR contains(strip_accents(lower(nfc_normalize(brand))), 'kettle'))),
r AS (SELECT product_id, count(*) AS n, CAST(sum(rating) AS DOUBLE) / count(*) AS avg_rating FROM reviews WHERE is_active GROUP BY product_id),
s AS (SELECT l.product_id, CAST(sum(l.quantity) AS BIGINT) AS sold FROM purchase_lines l JOIN purchases o ON o.id = l.order_id
      WHERE o.status IN ('delivered', 'completed') GROUP BY l.product_id),
k AS (
  SELECT m.id, m.name, m.price, c.name AS category_name, r.avg_rating, CAST(coalesce(r.n, 0) AS BIGINT) AS review_count,
         s.sold AS total_sold
  FROM m LEFT JOIN categories c ON c.id = m.category_id LEFT JOIN r ON r.product_id = m.id LEFT JOIN s ON s.product_id = m.id
  WHERE r.avg_rating >= 3)
SELECT row_number() OVER (ORDER BY total_sold DESC NULLS LAST, id) AS rank, id AS product_id, name, price, category_name,
       avg_rating, review_count, total_sold, (SELECT count(*) FROM k) AS total_items
FROM k ORDER BY total_sold DESC NULLS LAST, id LIMIT 20
