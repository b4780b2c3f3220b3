-- Requests numbered per client, route class and 15-minute window, flagged beyond the class limit.
WITH r AS (SELECT DISTINCT ON (seq) * FROM api_requests),
c AS (
  SELECT seq, ts, client_id,
         CASE WHEN starts_with(path, '/api/auth/') THEN 'auth' WHEN starts_with(path, '/api/payments/') THEN 'payment' ELSE 'api' END AS route_class,
         time_bucket(INTERVAL 15 MINUTE, ts) AS window_start FROM r),
n AS (SELECT *, row_number() OVER (PARTITION BY client_id, route_class, window_start ORDER BY ts, seq) AS n FROM c)
SELECT seq, client_id, route_class, window_start, n,
       n > CASE route_class WHEN 'auth' THEN 5 WHEN 'payment' THEN 10 ELSE 100 END AS limited
FROM n
