-- uses: typed_applications
SELECT application_id, customer_id, applied_at, date_trunc('month', applied_at)::DATE AS applied_month,
       product, channel,
       CASE WHEN isfinite(amount) AND amount >= 0 THEN amount END AS requested_amount,
       term_months,
       CASE WHEN credit_score BETWEEN 300 AND 950 THEN credit_score END AS credit_score,
       status, status IS NOT DISTINCT FROM 'APPROVED' AS is_approved
FROM typed_applications
WHERE application_id IS NOT NULL AND place = 1
