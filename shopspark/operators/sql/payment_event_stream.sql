-- The settled payments the continuous settlement ends with: the same as replaying the whole feed at once.
WITH e AS (SELECT DISTINCT ON (seq) * FROM gateway_events),
p AS (
  SELECT seq, received_at, event_id, try_cast(payload AS JSON) AS j FROM e),
x AS (
  SELECT seq, received_at, event_id,
         CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') END AS type,
         CASE WHEN json_type(j, '$.data.object.id') = 'VARCHAR' THEN json_extract_string(j, '$.data.object.id') END AS intent,
         CASE WHEN json_type(j, '$.data.object.last_payment_error.message') NOT IN ('NULL', 'OBJECT', 'ARRAY')
              THEN json_extract_string(j, '$.data.object.last_payment_error.message') END AS message
  FROM p),
firsts AS (SELECT * FROM x QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1),
h AS (
  SELECT f.*, pay.id AS payment_id, pay.order_id, pay.status AS stored_status, pay.failure_reason AS stored_reason,
         pay.processed_at AS stored_processed
  FROM firsts f JOIN payments pay ON pay.transaction_id = f.intent
  WHERE f.type IN ('payment_intent.succeeded', 'payment_intent.payment_failed')),
s AS (
  SELECT *, lag(type) OVER (PARTITION BY payment_id ORDER BY seq) AS prev FROM h),
a AS (
  SELECT *, type = 'payment_intent.succeeded'
            AND NOT coalesce(CASE WHEN prev IS NULL THEN stored_status WHEN prev = 'payment_intent.succeeded' THEN 'completed' ELSE 'failed' END = 'completed', false) AS applies
  FROM s),
per AS (
  SELECT payment_id, order_id, any_value(stored_reason) AS stored_reason, any_value(stored_processed) AS stored_processed,
         arg_max(type, seq) AS last_type,
         arg_max(received_at, seq) FILTER (WHERE applies) AS applied_at,
         arg_max_null(message, seq) FILTER (WHERE type = 'payment_intent.payment_failed') AS fail_msg,
         count(*) FILTER (WHERE type = 'payment_intent.payment_failed') AS fails
  FROM a GROUP BY payment_id, order_id),
paid AS (SELECT DISTINCT order_id FROM a WHERE applies)
SELECT per.payment_id, per.order_id,
       CASE WHEN last_type = 'payment_intent.succeeded' THEN 'completed' ELSE 'failed' END AS payment_status,
       CASE WHEN fails > 0 THEN fail_msg ELSE stored_reason END AS failure_reason,
       coalesce(applied_at, stored_processed) AS processed_at,
       CASE WHEN paid.order_id IS NOT NULL AND o.id IS NOT NULL THEN 'processing' ELSE o.status END AS order_status,
       CASE WHEN paid.order_id IS NOT NULL AND o.id IS NOT NULL THEN 'completed' ELSE o.payment_status END AS order_payment_status
FROM per LEFT JOIN purchases o ON o.id = per.order_id LEFT JOIN paid ON paid.order_id = per.order_id
