-- The products table in its declared column order with the model defaults for nulls.
SELECT id, name, description, price, category_id, brand, coalesce(stock, 0) AS stock,
       coalesce(images, CAST([] AS VARCHAR[])) AS images, coalesce(average_rating, CAST(0 AS DECIMAL(3,2))) AS average_rating,
       coalesce(rating_count, 0) AS rating_count, coalesce(is_active, true) AS is_active, created_at, updated_at
FROM products
