-- Sign-up rules each account breaks: name length, email shape, password length.
WITH t AS (
  SELECT id, regexp_replace(name, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS n, regexp_replace(email, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS e, password
  FROM accounts)
SELECT id, list_filter([
  CASE WHEN n IS NULL OR length(n) NOT BETWEEN 2 AND 50 THEN 'name' END,
  CASE WHEN e IS NULL OR NOT regexp_full_match(e, '[^\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}@]+@[^\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}@]+\.[^\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}@]+') THEN 'email' END,
  CASE WHEN password IS NOT NULL AND length(password) < 6 THEN 'password' END], lambda x: x IS NOT NULL) AS errors
FROM t
