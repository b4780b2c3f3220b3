-- Per product: active review count and mean rating, with name and stock.
SELECT p.id AS product_id, p.name, p.stock, count(r.id) AS total_reviews, CAST(sum(r.rating) AS DOUBLE) / count(r.id) AS avg_rating
FROM products p LEFT JOIN reviews r ON r.product_id = p.id AND r.is_active
GROUP BY p.id, p.name, p.stock
