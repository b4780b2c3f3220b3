WITH requests AS (
    SELECT DISTINCT ON (seq) client_id, ts, method || ' ' || split_part(path, '?', 1) AS call,
           status_code BETWEEN 200 AND 299 AS ok
    FROM api_requests
), marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS starts
    FROM requests WINDOW w AS (PARTITION BY client_id ORDER BY ts)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY client_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM marked
), visits AS (
    SELECT min(ts)::DATE AS day,
           bool_or(ok AND regexp_full_match(call, 'GET /api/(products|products/[0-9]+|search)')) AS browsed,
           bool_or(ok AND regexp_full_match(call, 'POST /api/(cart/add|wishlist/move-to-cart/[0-9]+)')) AS carted,
           bool_or(ok AND call = 'POST /api/orders') AS ordered,
           bool_or(ok AND call = 'POST /api/payments/confirm') AS paid
    FROM numbered GROUP BY client_id, visit
)
SELECT day, count(*), count_if(browsed), count_if(carted), count_if(ordered), count_if(paid) FROM visits GROUP BY day
