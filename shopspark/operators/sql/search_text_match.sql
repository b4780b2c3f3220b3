-- Active products whose folded name, description or brand contains 'cafe grinder'.
SELECT id AS product_id FROM products
WHERE is_active AND (contains(strip_accents(lower(nfc_normalize(name))), 'cafe grinder')
   OR contains(strip_accents(lower(nfc_normalize(description))), 'cafe grinder')
   OR contains(strip_accents(lower(nfc_normalize(brand))), 'cafe grinder'))
