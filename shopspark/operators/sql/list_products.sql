-- Active Cookware products priced from 20, by price descending, first page of ten.
WITH cat AS (SELECT id FROM categories WHERE strip_accents(lower(nfc_normalize(name))) = 'cookware'),
m AS (
  SELECT p.* FROM products p
  WHERE p.is_active AND p.price >= 20
    AND (NOT EXISTS (SELECT 1 FROM cat) OR p.category_id IN (SELECT id FROM cat)))
SELECT row_number() OVER (ORDER BY m.price DESC NULLS LAST, m.id) AS rank, m.id, m.name, m.price, m.category_id,
       c.name AS category_name, (SELECT count(*) FROM m) AS total_items,
       CAST(ceil((SELECT count(*) FROM m) / 10.0) AS BIGINT) AS total_pages
FROM m LEFT JOIN categories c ON c.id = m.category_id
ORDER BY m.price DESC NULLS LAST, m.id LIMIT 10
