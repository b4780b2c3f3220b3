-- Quantities of expired non-empty carts returned to their products' stock.
WITH e AS (SELECT id FROM carts WHERE expires_at <= TIMESTAMPTZ '2027-01-01 00:00:00+00' AND item_count > 0),
a AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS added FROM cart_lines WHERE cart_id IN (SELECT id FROM e) GROUP BY product_id)
SELECT a.product_id, a.added, CAST(p.stock + a.added AS BIGINT) AS new_stock
FROM a JOIN products p ON p.id = a.product_id
