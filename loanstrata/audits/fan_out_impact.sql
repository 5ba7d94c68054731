-- uses: all_metrics, application_facts, silver_applications
WITH keyed (metric, hit_count, base_count, metric_value) AS (
    SELECT 'approval_rate', count(*) FILTER (is_approved) AS hits, count(*), round(10000 * hits / count(*)) / 10000
    FROM (SELECT is_approved FROM application_facts
          UNION ALL SELECT status = 'APPROVED' FROM silver_applications WHERE application_id IS NULL)
    UNION ALL
    SELECT 'time_to_disbursement', NULL, count(*),
           round(100 * sum(disbursed_at - applied_at) / count(disbursed_at - applied_at)) / 100
    FROM silver_disbursements JOIN application_facts USING (application_id) WHERE is_approved
    UNION ALL
    SELECT 'delinquency_rate', count(*) FILTER (is_delinquent) AS hits, count(*), round(10000 * hits / count(*)) / 10000
    FROM (SELECT paid_at IS NULL OR paid_at > DATE '2026-01-15' AS is_delinquent
          FROM silver_installments WHERE due_date <= DATE '2026-01-15')
)
SELECT metric, 'published' AS basis, hit_count, base_count, metric_value
FROM all_metrics WHERE segment_type = 'total' AND base_count > 0
UNION ALL
SELECT metric, 'one_row_per_application', hit_count, base_count, metric_value FROM keyed WHERE base_count > 0
