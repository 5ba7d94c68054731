-- uses: silver_customers, silver_applications, silver_installments, quarantined_disbursements, quarantined_installments
SELECT 'customers' AS table_name, count(*) AS row_count, count(DISTINCT customer_id) AS id_count,
       (SELECT count(*) FROM silver_customers WHERE COLUMNS(*) IS NOT NULL) AS complete_count
FROM silver_customers
UNION ALL
SELECT 'loan_applications', count(*), count(DISTINCT application_id),
       (SELECT count(*) FROM silver_applications WHERE COLUMNS(*) IS NOT NULL)
FROM silver_applications
UNION ALL
SELECT 'disbursements', count(*), count(DISTINCT disbursement_id),
       (SELECT count(*) FROM silver_disbursements WHERE COLUMNS(*) IS NOT NULL)
FROM silver_disbursements
UNION ALL
SELECT 'installments', count(*), count(DISTINCT installment_id),
       (SELECT count(*) FROM silver_installments WHERE COLUMNS(*) IS NOT NULL)
FROM silver_installments
UNION ALL
SELECT 'quarantine_disbursements', count(*), count(DISTINCT disbursement_id),
       (SELECT count(*) FROM quarantined_disbursements WHERE COLUMNS(*) IS NOT NULL)
FROM quarantined_disbursements
UNION ALL
SELECT 'quarantine_installments', count(*), count(DISTINCT installment_id),
       (SELECT count(*) FROM quarantined_installments WHERE COLUMNS(*) IS NOT NULL)
FROM quarantined_installments
