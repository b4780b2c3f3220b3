-- Product rules each products row breaks, in rule order.
SELECT id, list_filter([
  CASE WHEN name IS NULL OR length(regexp_replace(name, '^\s+|\s+$', '', 'g')) = 0 THEN 'name' END,
  CASE WHEN description IS NULL OR length(regexp_replace(description, '^\s+|\s+$', '', 'g')) = 0 THEN 'description' END,
  CASE WHEN price IS NULL OR price < 0 THEN 'price' END,
  CASE WHEN category_id IS NULL OR category_id < 1 THEN 'category_id' END,
  CASE WHEN stock IS NULL OR stock < 0 THEN 'stock' END], lambda e: e IS NOT NULL) AS errors
FROM products
