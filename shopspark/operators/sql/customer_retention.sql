WITH bought AS (
    SELECT user_id, date_trunc('month', created_at)::DATE AS month, total_amount FROM purchases WHERE status IN ('delivered', 'completed')
), won AS (
    SELECT user_id, min(month) AS cohort_month FROM bought GROUP BY user_id
), grid AS (
    SELECT cohort_month, count(*) AS cohort_size,
           unnest(range(date_diff('month', cohort_month, (SELECT max(month) FROM bought)) + 1)) AS months_since
    FROM won GROUP BY cohort_month
)
SELECT g.cohort_month, months_since::INT, cohort_size, count(DISTINCT b.user_id), count(DISTINCT b.user_id) / cohort_size,
       coalesce(sum(total_amount), 0)::DECIMAL(24, 2)
FROM grid g LEFT JOIN (bought JOIN won USING (user_id)) b
  ON b.cohort_month = g.cohort_month AND date_diff('month', g.cohort_month, b.month) = months_since
GROUP BY g.cohort_month, months_since, cohort_size
