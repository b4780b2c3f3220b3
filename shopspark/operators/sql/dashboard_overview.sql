-- One-row shop overview.
SELECT (SELECT count(*) FROM accounts) AS total_users,
       (SELECT count(*) FROM purchases) AS total_orders,
       (SELECT count(*) FROM products WHERE is_active) AS total_products,
       (SELECT CAST(coalesce(sum(total_amount) FILTER (WHERE status IN ('delivered', 'completed')), 0) AS DECIMAL(20,2)) FROM purchases) AS total_revenue,
       (SELECT count(*) FILTER (WHERE status IN ('pending', 'processing')) FROM purchases) AS pending_orders
