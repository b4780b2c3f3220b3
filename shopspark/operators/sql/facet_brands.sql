-- The twenty brand groups with most active products matching 'pro', the empty brand dropped afterwards.
WITH m AS (
  SELECT * FROM products
  WHERE is_active AND brand IS NOT NULL AND (contains(strip_accents(lower(nfc_normalize(name))), 'pro')
     OR contains(strip_accents(lower(nfc_normalize(description))), 'pro')
     OR contains(strip_accents(lower(nfc_normalize(brand))), 'pro'))),
g AS (
  SELECT strip_accents(lower(nfc_normalize(regexp_replace(brand, '^\s+|\s+$', '', 'g')))) AS k, min(brand COLLATE "C") AS brand,
         count(*) AS product_count
  FROM m GROUP BY 1),
t AS (SELECT *, CAST(row_number() OVER (ORDER BY product_count DESC, brand COLLATE "C") AS INT) AS rank FROM g
      ORDER BY product_count DESC, brand COLLATE "C" LIMIT 20)
SELECT brand, rank, product_count FROM t WHERE k <> ''
