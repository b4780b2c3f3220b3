-- Move-to-wishlist requests: a line moves once, unless its product is already wished for.
WITH r AS (
  SELECT DISTINCT ON (seq) seq, user_id, body,
         try_cast(CASE WHEN regexp_full_match(regexp_extract(split_part(path, '?', 1), '/([^/]*)$', 1), '-?[0-9]+')
                       THEN regexp_extract(split_part(path, '?', 1), '/([^/]*)$', 1) END AS BIGINT) AS line_id
  FROM api_requests WHERE method = 'POST' AND regexp_full_match(split_part(path, '?', 1), '/api/cart/move-to-wishlist/[^/]+')),
c AS (SELECT user_id, min(id) AS cart_id FROM carts GROUP BY user_id),
s AS (
  SELECT r.*, l.product_id,
         EXISTS (SELECT 1 FROM wishlists w WHERE w.user_id = r.user_id AND w.product_id = l.product_id) AS wished,
         CASE WHEN body IS NOT NULL AND try_cast(body AS JSON) IS NULL THEN 'malformed'
              WHEN r.user_id IS NULL THEN 'unauthenticated' WHEN c.cart_id IS NULL THEN 'cart_not_found'
              WHEN l.id IS NULL OR l.cart_id <> c.cart_id THEN 'item_not_found' END AS static
  FROM r LEFT JOIN c ON c.user_id = r.user_id LEFT JOIN cart_lines l ON l.id = r.line_id),
n AS (SELECT *, count(*) FILTER (WHERE static IS NULL AND NOT wished) OVER (PARTITION BY line_id ORDER BY seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS moved FROM s),
k AS (SELECT *, coalesce(static, CASE WHEN moved > 0 THEN 'item_not_found' END,
                         CASE WHEN wished THEN 'already_in_wishlist' END) AS reason FROM n)
SELECT seq, user_id, reason IS NULL AS accepted, reason, line_id, product_id FROM k
