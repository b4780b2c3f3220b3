-- Order-detail requests answered for the owner or an admin.
WITH r AS (
  SELECT DISTINCT ON (seq) seq, user_id AS requester, CAST(split_part(split_part(path, '?', 1), '/', 4) AS BIGINT) AS order_id
  FROM api_requests WHERE method = 'GET' AND regexp_full_match(split_part(path, '?', 1), '/api/orders/[0-9]+')),
lc AS (SELECT order_id, count(*) AS n FROM purchase_lines GROUP BY order_id),
j AS (
  SELECT r.*, o.id AS oid, o.user_id AS owner, o.total_amount, a.name AS bname, a.email AS bemail,
         EXISTS (SELECT 1 FROM accounts x WHERE x.id = r.requester AND x.role = 'admin') AS is_admin, lc.n
  FROM r LEFT JOIN purchases o ON o.id = r.order_id LEFT JOIN accounts a ON a.id = o.user_id
  LEFT JOIN lc ON lc.order_id = r.order_id),
k AS (
  SELECT *, CASE WHEN requester IS NULL THEN 'unauthenticated' WHEN oid IS NULL THEN 'not_found'
                 WHEN owner <> requester AND NOT is_admin THEN 'forbidden' ELSE 'ok' END AS outcome FROM j)
SELECT seq, order_id, outcome, CASE WHEN outcome = 'ok' THEN bname END AS buyer_name,
       CASE WHEN outcome = 'ok' THEN bemail END AS buyer_email,
       CASE WHEN outcome = 'ok' THEN CAST(coalesce(n, 0) AS BIGINT) END AS line_count,
       CASE WHEN outcome = 'ok' THEN total_amount END AS total_amount
FROM k
