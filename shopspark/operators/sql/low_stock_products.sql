-- Ten active products with the least stock at or below 10.
SELECT CAST(row_number() OVER (ORDER BY stock, id) AS INT) AS rank, id AS product_id, name, stock, price
FROM products WHERE is_active AND stock <= 10 ORDER BY stock, id LIMIT 10
