-- Add-to-wishlist requests: active products once per user.
WITH r AS (
  SELECT DISTINCT ON (seq) seq, user_id, body, try_cast(body AS JSON) AS j
  FROM api_requests WHERE method = 'POST' AND split_part(path, '?', 1) = '/api/wishlist/add'),
f AS (
  SELECT seq, user_id, body IS NOT NULL AND j IS NULL AS malformed,
         CASE WHEN json_type(j, '$.productId') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(j, '$.productId') AS BIGINT)
              WHEN json_type(j, '$.productId') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '$.productId')), '-?[0-9]+')
              THEN CAST(trim(json_extract_string(j, '$.productId')) AS BIGINT) END AS product_id
  FROM r),
s AS (
  SELECT f.*, CASE WHEN malformed THEN 'malformed' WHEN user_id IS NULL THEN 'unauthenticated'
                   WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.id = f.product_id AND p.is_active) THEN 'not_found'
                   WHEN EXISTS (SELECT 1 FROM wishlists w WHERE w.user_id = f.user_id AND w.product_id = f.product_id)
                   THEN 'duplicate' END AS static
  FROM f),
n AS (SELECT *, count(*) FILTER (WHERE static IS NULL) OVER (PARTITION BY user_id, product_id ORDER BY seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM s)
SELECT seq, user_id, coalesce(static, CASE WHEN before > 0 THEN 'duplicate' END) IS NULL AS accepted,
       coalesce(static, CASE WHEN before > 0 THEN 'duplicate' END) AS reason, product_id
FROM n
