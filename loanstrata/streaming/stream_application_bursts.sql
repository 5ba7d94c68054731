WITH gaps AS (
    SELECT customer_id, application_id, updated_at,
           epoch_us(updated_at) - lag(epoch_us(updated_at)) OVER (PARTITION BY customer_id ORDER BY updated_at) AS gap
    FROM application_updates
    WHERE status = 'PENDING' AND customer_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 72 * 3600000000) OVER (PARTITION BY customer_id ORDER BY updated_at) AS burst_no
    FROM gaps
)
SELECT customer_id, min(updated_at) AS first_at, max(updated_at) AS last_at,
       count(DISTINCT application_id) AS application_count
FROM numbered
GROUP BY customer_id, burst_no
HAVING application_count >= 2
