-- TF-IDF relevance of every active product for 'wireless headphones'.
WITH docs AS (
  SELECT id, is_active,
         list_filter(regexp_extract_all(lower(coalesce(name, '') || ' ' || coalesce(description, '')), '[\p{L}\p{N}]+'),
                     lambda t: length(t) >= 3) AS toks
  FROM products),
terms AS (SELECT unnest(['wireless', 'headphones']) AS term),
stats AS (
  SELECT t.term, (SELECT count(*) FROM docs) AS n, count(*) FILTER (WHERE list_contains(d.toks, t.term)) AS df
  FROM terms t, docs d GROUP BY t.term)
SELECT d.id AS product_id,
       coalesce(sum(CASE WHEN s.df > 0 THEN length(list_filter(d.toks, lambda x: x = s.term)) * pow(log10(s.n / s.df), 2) ELSE 0 END), 0.0) AS score
FROM docs d, stats s WHERE d.is_active GROUP BY d.id
