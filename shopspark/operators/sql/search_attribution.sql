WITH ok AS (
    SELECT DISTINCT ON (seq) *, split_part(path, '?', 1) AS route, '&' || substr(path, strpos(path, '?') + 1) AS query
    FROM api_requests WHERE status_code BETWEEN 200 AND 299
), searches AS (
    SELECT * FROM (
        SELECT seq, client_id, ts,
               lower(trim(url_decode(replace(regexp_extract(query, '&q=([^&]*)', 1), '+', ' ')))) AS term
        FROM ok WHERE method = 'GET' AND route = '/api/search' AND contains(path, '?'))
    WHERE term <> ''
), items AS (
    SELECT seq, client_id, ts, unnest(json_extract(body, '$.order_items[*].product_id')) AS product
    FROM ok WHERE method = 'POST' AND route = '/api/orders' AND json_valid(body)
), ordered AS (
    SELECT seq, client_id, ts, product::BIGINT AS product_id FROM items WHERE json_type(product) IN ('UBIGINT', 'BIGINT')
), found AS (
    SELECT term, id FROM (SELECT DISTINCT term, strip_accents(lower(nfc_normalize(term))) AS folded FROM searches) t
    JOIN products ON is_active AND (contains(strip_accents(lower(nfc_normalize(name))), folded)
        OR contains(strip_accents(lower(nfc_normalize(description))), folded)
        OR contains(strip_accents(lower(nfc_normalize(brand))), folded))
), converted AS (
    SELECT s.term, s.seq, o.seq AS order_seq
    FROM searches s JOIN ordered o ON o.client_id = s.client_id AND o.ts > s.ts AND o.ts <= s.ts + INTERVAL 7 DAY
    JOIN found f ON f.term = s.term AND f.id = o.product_id
)
SELECT term, count(*), (SELECT count(*) FROM found f WHERE f.term = s.term),
       (SELECT count(DISTINCT seq) FROM converted c WHERE c.term = s.term),
       (SELECT count(DISTINCT order_seq) FROM converted c WHERE c.term = s.term)
FROM searches s GROUP BY term
