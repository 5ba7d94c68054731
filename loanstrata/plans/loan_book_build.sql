SELECT 'customers' AS table_name, count(DISTINCT customer_id) AS row_count FROM customers
UNION ALL SELECT 'loan_applications', count(DISTINCT application_id) FROM loan_applications
UNION ALL SELECT 'disbursements', count(DISTINCT disbursement_id) FROM disbursements
UNION ALL SELECT 'installments', count(DISTINCT installment_id) FROM installments
