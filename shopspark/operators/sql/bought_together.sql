WITH bought AS (
    SELECT DISTINCT l.order_id, l.product_id
    FROM purchase_lines l JOIN purchases o ON o.id = l.order_id
    WHERE o.status IN ('delivered', 'completed')
), pairs AS (
    SELECT a.product_id, b.product_id AS recommended_id, count(*) AS orders_together
    FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    WHERE b.product_id IN (SELECT id FROM products WHERE is_active)
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, recommended_id) AS rank FROM pairs
)
SELECT product_id, rank, recommended_id, orders_together,
       orders_together / (SELECT count(*) FROM bought b WHERE b.product_id = r.product_id) AS share
FROM ranked r WHERE rank <= 5
