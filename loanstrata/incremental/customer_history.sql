-- uses: silver_customers
WITH states AS (
    SELECT customer_id, province, segment, NULL::TIMESTAMP AS valid_from
    FROM silver_customers WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT customer_id, CASE WHEN trim(province, ' ') <> '' THEN province ELSE 'UNKNOWN' END, segment, updated_at
    FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY update_id DESC) = 1
),
openings AS (
    FROM states
    QUALIFY [province, segment] IS DISTINCT FROM
            lag([province, segment]) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT customer_id, (row_number() OVER w)::INT AS version_no, province, segment, valid_from,
       lead(valid_from) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
