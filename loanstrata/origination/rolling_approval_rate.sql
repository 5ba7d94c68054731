-- uses: application_facts
WITH days AS (
    SELECT unnest(generate_series(min(applied_at), max(applied_at), INTERVAL 1 DAY))::DATE AS as_of_date
    FROM application_facts
)
SELECT channel, as_of_date, count(*) FILTER (is_approved) AS approved_count, count(*) AS total_count,
       round(10000 * approved_count / total_count) / 10000 AS approval_rate
FROM days JOIN application_facts ON applied_at BETWEEN as_of_date - 29 AND as_of_date
GROUP BY channel, as_of_date
