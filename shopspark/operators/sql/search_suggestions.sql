-- Type-ahead for 'no': names of the first eight matching (name, brand) pairs, their brands, then five categories.
WITH pairs AS (
  SELECT DISTINCT name, brand FROM products
  WHERE is_active AND (contains(strip_accents(lower(nfc_normalize(name))), 'no') OR contains(strip_accents(lower(nfc_normalize(brand))), 'no'))),
p8 AS (SELECT *, row_number() OVER (ORDER BY name COLLATE "C" NULLS FIRST, brand COLLATE "C" NULLS FIRST) AS pos FROM pairs
       ORDER BY name COLLATE "C" NULLS FIRST, brand COLLATE "C" NULLS FIRST LIMIT 8),
c5 AS (SELECT name, row_number() OVER (ORDER BY name COLLATE "C" NULLS FIRST, id) AS pos FROM categories
       WHERE is_active AND contains(strip_accents(lower(nfc_normalize(name))), 'no')
       ORDER BY name COLLATE "C" NULLS FIRST, id LIMIT 5),
e AS (
  SELECT name AS s, pos AS o FROM p8 UNION ALL SELECT brand, 100 + pos FROM p8 WHERE brand IS NOT NULL
  UNION ALL SELECT name, 200 + pos FROM c5),
f AS (SELECT s, min(o) AS o FROM e WHERE s IS NOT NULL GROUP BY s)
SELECT CAST(row_number() OVER (ORDER BY o) AS INT) AS rank, s AS suggestion FROM f ORDER BY o LIMIT 10
