-- uses: application_segments, silver_installments
WITH cutoffs AS (
    SELECT unnest(generate_series(DATE '2022-02-15', DATE '2026-01-15', INTERVAL 1 MONTH))::DATE AS cutoff_date
),
rates AS (
    SELECT cutoff_date, segment_type, segment_value,
           count(*) FILTER (paid_at IS NULL OR paid_at > cutoff_date) AS delinquent_count, count(*) AS due_count,
           round(10000 * delinquent_count / due_count) / 10000 AS delinquency_rate
    FROM silver_installments
    JOIN silver_disbursements USING (disbursement_id)
    JOIN application_segments USING (application_id)
    JOIN cutoffs ON due_date <= cutoff_date
    GROUP BY cutoff_date, segment_type, segment_value
)
SELECT * FROM rates
UNION ALL
SELECT cutoff_date, 'total', 'ALL', NULL, 0, NULL FROM cutoffs ANTI JOIN rates USING (cutoff_date)
