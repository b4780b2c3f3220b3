-- Lowest and highest price of active products matching 'tent'.
SELECT coalesce(min(price), CAST(0 AS DECIMAL(10,2))) AS min_price, coalesce(max(price), CAST(0 AS DECIMAL(10,2))) AS max_price
FROM products
WHERE is_active AND (contains(strip_accents(lower(nfc_normalize(name))), 'tent')
   OR contains(strip_accents(lower(nfc_normalize(description))), 'tent')
   OR contains(strip_accents(lower(nfc_normalize(brand))), 'tent'))
