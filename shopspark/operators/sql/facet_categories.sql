-- Active products matching 'pro' per active category.
SELECT c.id AS category_id, c.name, count(*) AS product_count
FROM products p JOIN categories c ON c.id = p.category_id
WHERE c.is_active AND p.is_active AND (contains(strip_accents(lower(nfc_normalize(p.name))), 'pro')
   OR contains(strip_accents(lower(nfc_normalize(p.description))), 'pro')
   OR contains(strip_accents(lower(nfc_normalize(p.brand))), 'pro'))
GROUP BY c.id, c.name
