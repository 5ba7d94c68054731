-- uses: silver_customers, silver_applications, silver_installments
WITH rules (rule_name, checked_count, hit_count) AS (
    SELECT 'province_imputed', count(*), count(*) FILTER (is_province_imputed) FROM silver_customers
    UNION ALL SELECT 'amount_invalid', count(*), count(*) FILTER (is_requested_amount_invalid) FROM silver_applications
    UNION ALL SELECT 'application_undated', count(*), count(*) - count(applied_at) FROM silver_applications
    UNION ALL SELECT 'disbursement_undated', count(*), count(*) - count(disbursed_at) FROM silver_disbursements
    UNION ALL SELECT 'installment_undated', count(*), count(*) - count(due_date) FROM silver_installments
    UNION ALL SELECT 'installment_unpaid', count(*), count(*) FILTER (NOT is_paid) FROM silver_installments
    UNION ALL SELECT 'disbursement_quarantined', count(*), count(reason) FROM checked_disbursements
    UNION ALL SELECT 'installment_quarantined', count(*), count(reason) FROM checked_installments
)
SELECT *, round(10000 * hit_count / nullif(checked_count, 0)) / 10000 AS hit_rate FROM rules
