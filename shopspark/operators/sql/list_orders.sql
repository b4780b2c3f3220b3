-- Second page of ten delivered orders by total descending, with buyer and line count.
WITH m AS (SELECT * FROM purchases WHERE strip_accents(lower(nfc_normalize(status))) = 'delivered'),
p AS (SELECT *, row_number() OVER (ORDER BY total_amount DESC NULLS LAST, id) AS rank FROM m)
SELECT p.rank, p.id AS order_id, p.user_id, a.name AS buyer_name, p.total_amount, p.created_at,
       (SELECT count(*) FROM purchase_lines l WHERE l.order_id = p.id) AS line_count,
       (SELECT count(*) FROM m) AS total_items, CAST(ceil((SELECT count(*) FROM m) / 10.0) AS BIGINT) AS total_pages
FROM p LEFT JOIN accounts a ON a.id = p.user_id WHERE p.rank BETWEEN 11 AND 20
