-- uses: silver_customers, installment_facts
WITH gaps (rule_name, record_id, days) AS (
    SELECT 'created_before_birth', customer_id, birth_date - created_at
    FROM silver_customers WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT 'applied_before_created', application_id, created_at - applied_at
    FROM application_facts JOIN silver_customers USING (customer_id)
    UNION ALL
    SELECT 'disbursed_before_applied', disbursement_id, applied_at - disbursed_at
    FROM loan_facts JOIN application_facts USING (application_id)
    UNION ALL
    SELECT 'due_before_disbursed', installment_id, disbursed_at - due_date
    FROM installment_facts JOIN loan_facts USING (disbursement_id)
    UNION ALL
    SELECT 'paid_before_disbursed', installment_id, disbursed_at - paid_at
    FROM installment_facts JOIN loan_facts USING (disbursement_id)
)
SELECT rule_name, record_id, days::INT AS days_early FROM gaps WHERE days >= 1
