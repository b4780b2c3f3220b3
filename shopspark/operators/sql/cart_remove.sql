-- Remove-line requests: a line of the requester's own cart, removed once.
WITH r AS (
  SELECT DISTINCT ON (seq) seq, user_id, body,
         try_cast(CASE WHEN regexp_full_match(regexp_extract(split_part(path, '?', 1), '/([^/]*)$', 1), '-?[0-9]+')
                       THEN regexp_extract(split_part(path, '?', 1), '/([^/]*)$', 1) END AS BIGINT) AS line_id
  FROM api_requests WHERE method = 'DELETE' AND regexp_full_match(split_part(path, '?', 1), '/api/cart/items/[^/]+')),
c AS (SELECT user_id, min(id) AS cart_id FROM carts GROUP BY user_id),
s AS (
  SELECT r.*, CASE WHEN body IS NOT NULL AND try_cast(body AS JSON) IS NULL THEN 'malformed'
                   WHEN r.user_id IS NULL THEN 'unauthenticated' WHEN c.cart_id IS NULL THEN 'cart_not_found'
                   WHEN NOT EXISTS (SELECT 1 FROM cart_lines l WHERE l.id = r.line_id AND l.cart_id = c.cart_id)
                   THEN 'item_not_found' END AS static
  FROM r LEFT JOIN c ON c.user_id = r.user_id),
n AS (SELECT *, count(*) FILTER (WHERE static IS NULL) OVER (PARTITION BY line_id ORDER BY seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM s)
SELECT seq, user_id, coalesce(static, CASE WHEN before > 0 THEN 'item_not_found' END) IS NULL AS accepted,
       coalesce(static, CASE WHEN before > 0 THEN 'item_not_found' END) AS reason, line_id
FROM n
