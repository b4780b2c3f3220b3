-- Payments pending for 30 minutes or more fail; their orders' payment fails.
SELECT p.id AS payment_id, p.order_id, 'failed' AS status, 'Payment timeout' AS failure_reason,
       CASE WHEN o.id IS NOT NULL THEN 'failed' END AS order_payment_status
FROM payments p LEFT JOIN (SELECT DISTINCT id FROM purchases) o ON o.id = p.order_id
WHERE p.status = 'pending' AND p.created_at <= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 30 MINUTE
