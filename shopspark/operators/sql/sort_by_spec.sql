-- Every product ranked by price descending, then folded name, then id.
SELECT row_number() OVER (ORDER BY price DESC NULLS LAST, strip_accents(lower(nfc_normalize(name))) NULLS FIRST, id) AS rank, id
FROM products
