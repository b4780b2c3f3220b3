SELECT o.* EXCLUDE (status, payment_status), list_filter([
    CASE WHEN total_amount <> lines_total THEN 'wrong_total' END,
    CASE WHEN payment_status = 'completed' AND paid < total_amount THEN 'underpaid' END,
    CASE WHEN paid > total_amount THEN 'overpaid' END,
    CASE WHEN paid > 0 AND paid >= total_amount AND payment_status <> 'completed' THEN 'not_marked_paid' END,
    CASE WHEN refunded > paid THEN 'over_refunded' END,
    CASE WHEN status = 'refunded' AND refunded = 0 THEN 'not_refunded' END,
    CASE WHEN EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.order_id AND p.status IN ('completed', 'refunded')
                      AND lower(p.currency) <> 'usd') THEN 'other_currency' END], lambda f: f IS NOT NULL) AS findings
FROM (
    SELECT id AS order_id, total_amount, status, payment_status,
        coalesce((SELECT sum(price * quantity) FROM purchase_lines l WHERE l.order_id = o.id), 0)::DECIMAL(24, 2) AS lines_total,
        coalesce((SELECT sum(amount) FROM payments p WHERE p.order_id = o.id AND status = 'completed'
                  AND lower(coalesce(currency, 'usd')) = 'usd'), 0)::DECIMAL(24, 2) AS paid,
        coalesce((SELECT -sum(amount) FROM payments p WHERE p.order_id = o.id AND status = 'refunded'
                  AND lower(coalesce(currency, 'usd')) = 'usd'), 0)::DECIMAL(24, 2) AS refunded
    FROM purchases o
) o
