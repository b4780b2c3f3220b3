-- Search history ranked by count, the top hundred kept.
WITH reqs AS (
  SELECT DISTINCT ON (seq) seq, ts, body FROM api_requests
  WHERE method = 'POST' AND split_part(path, '?', 1) = '/api/search/track'),
terms AS (
  SELECT ts, json_extract_string(try_cast(body AS JSON), '$.query') AS q FROM reqs
  WHERE json_type(try_cast(body AS JSON), '$.query') = 'VARCHAR'),
hist AS (
  SELECT lower(regexp_replace(q, '^\s+|\s+$', '', 'g')) AS query, count(*) AS search_count
  FROM terms WHERE length(q) >= 2 GROUP BY 1)
SELECT query, search_count, CAST(row_number() OVER (ORDER BY search_count DESC, query) AS INT) AS rank,
       row_number() OVER (ORDER BY search_count DESC, query) <= 100 AS kept
FROM hist
