-- uses: silver_customers, approved_applications, silver_installments
SELECT 'dim_customer' AS view_name, count(*) AS row_count, count(DISTINCT customer_id) AS id_count,
       min(created_at) AS first_date, max(created_at) AS last_date
FROM silver_customers
UNION ALL
SELECT 'fact_loan_application', count(*), count(DISTINCT application_id), min(applied_at), max(applied_at)
FROM silver_applications
UNION ALL
SELECT 'fact_loan_application_approved', count(*), count(DISTINCT application_id), min(applied_at), max(applied_at)
FROM approved_applications
UNION ALL
SELECT 'fact_disbursement', count(*), count(DISTINCT disbursement_id), min(disbursed_at), max(disbursed_at)
FROM silver_disbursements
UNION ALL
SELECT 'fact_installment', count(*), count(DISTINCT installment_id), min(due_date), max(due_date)
FROM silver_installments
