-- Remove-from-wishlist requests: the first request for a stored (user, product) entry removes it.
WITH r AS (
  SELECT DISTINCT ON (seq) seq, user_id, body,
         try_cast(regexp_extract(split_part(path, '?', 1), '/([^/]*)$', 1) AS BIGINT) AS product_id
  FROM api_requests WHERE method = 'DELETE' AND regexp_full_match(split_part(path, '?', 1), '/api/wishlist/[^/]+')),
s AS (
  SELECT r.*, CASE WHEN body IS NOT NULL AND try_cast(body AS JSON) IS NULL THEN 'malformed'
                   WHEN user_id IS NULL THEN 'unauthenticated'
                   WHEN NOT EXISTS (SELECT 1 FROM wishlists w WHERE w.user_id = r.user_id AND w.product_id = r.product_id)
                   THEN 'not_found' END AS static
  FROM r),
n AS (SELECT *, count(*) FILTER (WHERE static IS NULL) OVER (PARTITION BY user_id, product_id ORDER BY seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM s)
SELECT seq, user_id, coalesce(static, CASE WHEN before > 0 THEN 'not_found' END) IS NULL AS accepted,
       coalesce(static, CASE WHEN before > 0 THEN 'not_found' END) AS reason, product_id
FROM n
