WITH keys (table_name, key_value) AS (
    SELECT 'loan_applications', customer_id FROM loan_applications
    UNION ALL SELECT 'disbursements', application_id FROM disbursements
    UNION ALL SELECT 'installments', disbursement_id FROM installments
)
SELECT table_name, key_value, (sum(count(*)) OVER (PARTITION BY table_name))::BIGINT AS filled_count,
       count(*) AS row_estimate
FROM keys
WHERE key_value IS NOT NULL
GROUP BY table_name, key_value
QUALIFY 100 * row_estimate >= filled_count
