-- uses: application_facts
SELECT application_id, customer_id, row_number() OVER w AS sequence_no,
       lag(application_id) OVER w AS previous_application_id, lag(status) OVER w AS previous_status,
       (applied_at - lag(applied_at) OVER w)::INT AS days_since_previous,
       count(*) OVER (PARTITION BY customer_id ORDER BY applied_at
                      RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS recent_count
FROM application_facts
WHERE customer_id IS NOT NULL AND applied_at IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY applied_at, application_id)
