-- The live top ten search terms once the whole request log has streamed in.
WITH reqs AS (
  SELECT DISTINCT ON (seq) seq, ts, body FROM api_requests
  WHERE method = 'POST' AND split_part(path, '?', 1) = '/api/search/track'),
terms AS (
  SELECT ts, json_extract_string(try_cast(body AS JSON), '$.query') AS q FROM reqs
  WHERE json_type(try_cast(body AS JSON), '$.query') = 'VARCHAR'),
hist AS (
  SELECT lower(regexp_replace(q, '^\s+|\s+$', '', 'g')) AS query, count(*) AS search_count, max(ts) AS last_searched_at
  FROM terms WHERE length(q) >= 2 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY search_count DESC, query) AS INT) AS rank, query AS term, search_count AS count,
       last_searched_at AS last_searched
FROM hist ORDER BY search_count DESC, query LIMIT 10
