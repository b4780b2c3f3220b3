-- Sign-up requests: valid fields, then a new lower-cased email; the first request for an email wins.
WITH r AS (
  SELECT DISTINCT ON (seq) seq, body, try_cast(body AS JSON) AS j FROM api_requests
  WHERE method = 'POST' AND split_part(path, '?', 1) = '/api/auth/register'),
f AS (
  SELECT seq, body IS NOT NULL AND j IS NULL AS malformed,
         regexp_replace(CASE WHEN json_type(j, '$.name') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(j, '$.name') END, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS n,
         regexp_replace(CASE WHEN json_type(j, '$.email') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(j, '$.email') END, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS e,
         CASE WHEN json_type(j, '$.password') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(j, '$.password') END AS pw
  FROM r),
v AS (
  SELECT *, NOT malformed AND coalesce(length(n) BETWEEN 2 AND 50 AND regexp_full_match(e, '[^\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}@]+@[^\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}@]+\.[^\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}@]+')
                                       AND length(pw) >= 6, false) AS valid
  FROM f),
k AS (
  SELECT *, CASE WHEN valid THEN lower(e) END AS normalized_email,
         EXISTS (SELECT 1 FROM accounts a WHERE lower(regexp_replace(a.email, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = lower(v.e)) AS known,
         count(*) FILTER (WHERE valid) OVER (PARTITION BY CASE WHEN valid THEN lower(e) END ORDER BY seq
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM v),
o AS (
  SELECT *, CASE WHEN malformed THEN 'malformed' WHEN NOT valid THEN 'invalid'
                 WHEN known OR earlier > 0 THEN 'duplicate' END AS reason FROM k)
SELECT seq, reason IS NULL AS accepted, reason, normalized_email, CASE WHEN reason IS NULL THEN 'user' END AS role FROM o
