-- Canonical email per account (Gmail dots and tags dropped) and how many accounts share it.
WITH e AS (
  SELECT id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS em FROM accounts),
c AS (
  SELECT id, CASE WHEN contains(em, '@') AND regexp_extract(em, '@([^@]*)$', 1) IN ('gmail.com', 'googlemail.com')
                  THEN replace(split_part(regexp_extract(em, '^(.*)@[^@]*$', 1), '+', 1), '.', '') || '@gmail.com'
                  ELSE em END AS canonical_email
  FROM e)
SELECT id, canonical_email, count(*) OVER (PARTITION BY canonical_email) AS shared_count FROM c
