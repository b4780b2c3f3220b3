-- Admin refund requests against the order's first completed payment.
WITH r AS (
  SELECT DISTINCT ON (seq) seq, user_id, body, try_cast(body AS JSON) AS j FROM api_requests
  WHERE method = 'POST' AND split_part(path, '?', 1) = '/api/payments/refund'),
f AS (
  SELECT seq, user_id, body IS NOT NULL AND j IS NULL AS malformed,
         CASE WHEN json_type(j, '$.orderId') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(j, '$.orderId') AS BIGINT)
              WHEN json_type(j, '$.orderId') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '$.orderId')), '-?[0-9]+')
              THEN CAST(trim(json_extract_string(j, '$.orderId')) AS BIGINT) END AS order_id,
         CASE WHEN json_type(j, '$.amount') NOT IN ('NULL', 'OBJECT', 'ARRAY')
              THEN try_cast(trim(json_extract_string(j, '$.amount')) AS DECIMAL(38,10)) END AS amount
  FROM r),
paid AS (SELECT order_id, arg_min(id, id) AS pid, arg_min(amount, id) AS pamount FROM payments WHERE status = 'completed' GROUP BY order_id),
k AS (
  SELECT f.*, paid.pid, paid.pamount,
         CASE WHEN malformed THEN 'malformed'
              WHEN NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = f.user_id AND a.role = 'admin') THEN 'forbidden'
              WHEN NOT EXISTS (SELECT 1 FROM purchases o WHERE o.id = f.order_id) THEN 'not_found'
              WHEN paid.pid IS NULL THEN 'no_completed_payment' END AS reason
  FROM f LEFT JOIN paid ON paid.order_id = f.order_id)
SELECT seq, order_id, reason IS NULL AS accepted, reason, CASE WHEN reason IS NULL THEN pid END AS payment_id,
       CAST(CASE WHEN reason IS NULL THEN CASE WHEN amount IS NOT NULL THEN -round(amount, 2) ELSE -pamount END END AS DECIMAL(10,2)) AS refund_amount
FROM k
