-- uses: silver_applications, silver_installments
-- One row per unit that a metric counts, with the columns of its application.
SELECT 'approval_rate' AS metric, a.*, status = 'APPROVED' AS is_hit, NULL AS days
FROM silver_applications a
UNION ALL
SELECT 'time_to_disbursement', a.*, NULL, disbursed_at - applied_at
FROM silver_applications a JOIN silver_disbursements d ON d.application_id = a.application_id
WHERE status = 'APPROVED'
UNION ALL
SELECT 'delinquency_rate', a.*, paid_at IS NULL OR paid_at > DATE '2026-01-15', NULL
FROM silver_applications a
JOIN silver_disbursements d ON d.application_id = a.application_id
JOIN silver_installments USING (disbursement_id)
WHERE due_date <= DATE '2026-01-15'
