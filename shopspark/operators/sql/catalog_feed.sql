-- Products with a URL slug and a US-dollar price text.
SELECT id, name, regexp_replace(replace(lower(name), ' ', '-'), '[^A-Za-z0-9_-]', '', 'g') AS slug,
       CASE WHEN price IS NOT NULL THEN '$' || format('{:,.2f}', price) END AS price_text
FROM products
