-- uses: application_segments, silver_installments
WITH due AS (
    SELECT segment_type, segment_value, paid_at
    FROM silver_installments
    JOIN silver_disbursements USING (disbursement_id)
    JOIN application_segments USING (application_id)
    WHERE due_date <= DATE '2026-01-15'
)
SELECT segment_type, segment_value,
       count(*) FILTER (paid_at IS NULL OR paid_at > DATE '2026-01-15') AS delinquent_count,
       count(*) AS due_count,
       round(10000 * delinquent_count / due_count) / 10000 AS delinquency_rate
FROM due
GROUP BY segment_type, segment_value
UNION ALL
SELECT 'total', 'ALL', NULL, 0, NULL WHERE NOT EXISTS (FROM due)
