-- Active products with category id and name.
SELECT p.id, p.name, p.price, p.stock, p.category_id, c.name AS category_name
FROM products p LEFT JOIN categories c ON c.id = p.category_id WHERE p.is_active
