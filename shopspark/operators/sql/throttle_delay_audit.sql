-- Slow-down delay per request: half a second per request beyond fifty in a client's window, at most 20 s.
WITH r AS (SELECT DISTINCT ON (seq) * FROM api_requests),
n AS (SELECT seq, client_id, time_bucket(INTERVAL 15 MINUTE, ts) AS window_start,
             row_number() OVER (PARTITION BY client_id, time_bucket(INTERVAL 15 MINUTE, ts) ORDER BY ts, seq) AS n FROM r)
SELECT seq, client_id, window_start, n, CAST(least(greatest(n - 50, 0) * 500, 20000) AS BIGINT) AS delay_ms FROM n
