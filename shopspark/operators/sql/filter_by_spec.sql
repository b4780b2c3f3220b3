-- Products priced 100 to 500 whose brand folds to 'norvik'.
SELECT id, name, price, brand FROM products
WHERE price >= 100 AND price <= 500 AND strip_accents(lower(nfc_normalize(brand))) = 'norvik'
