-- Requests whose user agent, path or body carries a script, SQL-injection or command pattern.
WITH r AS (SELECT DISTINCT ON (seq) * FROM api_requests),
m AS (
  SELECT seq, client_id,
         list_filter([CASE WHEN regexp_matches(lower(user_agent), '<script[^>]*>.*?</script>|javascript:|on[A-Za-z0-9_]+\s*=|union\s+select|drop\s+table|exec\s*\(|xp_') THEN 'user_agent' END,
                      CASE WHEN regexp_matches(lower(path), '<script[^>]*>.*?</script>|javascript:|on[A-Za-z0-9_]+\s*=|union\s+select|drop\s+table|exec\s*\(|xp_') THEN 'path' END,
                      CASE WHEN regexp_matches(lower(body), '<script[^>]*>.*?</script>|javascript:|on[A-Za-z0-9_]+\s*=|union\s+select|drop\s+table|exec\s*\(|xp_') THEN 'body' END],
                     lambda x: x IS NOT NULL) AS matched_columns
  FROM r)
SELECT seq, client_id, matched_columns FROM m WHERE len(matched_columns) > 0
