-- Active products in categories whose name contains 'care', priced 10 to 200, brand containing 'nor', in stock.
WITH named AS (SELECT id FROM categories WHERE contains(strip_accents(lower(nfc_normalize(name))), 'care'))
SELECT id AS product_id FROM products
WHERE is_active AND (NOT EXISTS (SELECT 1 FROM named) OR category_id IN (SELECT id FROM named))
  AND price >= 10 AND price <= 200 AND contains(strip_accents(lower(nfc_normalize(brand))), 'nor') AND stock > 0
