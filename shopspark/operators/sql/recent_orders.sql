-- The ten newest orders of the last seven days with their buyer.
SELECT CAST(row_number() OVER (ORDER BY o.created_at DESC, o.id DESC) AS INT) AS rank, o.id AS order_id, o.user_id,
       a.name AS user_name, a.email, o.total_amount, o.status, o.created_at
FROM purchases o LEFT JOIN accounts a ON a.id = o.user_id
WHERE o.created_at >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 7 DAY
ORDER BY o.created_at DESC, o.id DESC LIMIT 10
