-- Search history from tracked search requests: trimmed lower-cased terms, counts and last time.
WITH reqs AS (
  SELECT DISTINCT ON (seq) seq, ts, body FROM api_requests
  WHERE method = 'POST' AND split_part(path, '?', 1) = '/api/search/track'),
terms AS (
  SELECT ts, json_extract_string(try_cast(body AS JSON), '$.query') AS q FROM reqs
  WHERE json_type(try_cast(body AS JSON), '$.query') = 'VARCHAR')
SELECT lower(regexp_replace(q, '^\s+|\s+$', '', 'g')) AS query, count(*) AS search_count, max(ts) AS last_searched_at
FROM terms WHERE length(q) >= 2 GROUP BY 1
