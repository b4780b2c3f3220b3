-- One stock alert per product row at or below the threshold of 10.
SELECT id AS product_id, stock AS stock_level, updated_at AS "timestamp" FROM products WHERE stock <= 10
