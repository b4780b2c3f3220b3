-- Wishlist entries with active products and categories, newest first per user.
SELECT w.id AS wishlist_id, w.user_id, w.product_id,
       CAST(row_number() OVER (PARTITION BY w.user_id ORDER BY w.added_at DESC NULLS LAST, w.id DESC) AS INT) AS rank,
       p.name AS product_name, p.price, c.name AS category_name, w.added_at
FROM wishlists w LEFT JOIN products p ON p.id = w.product_id AND p.is_active
LEFT JOIN categories c ON c.id = p.category_id
