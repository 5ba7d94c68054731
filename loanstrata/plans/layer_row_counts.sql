-- uses: silver_build
SELECT 'bronze' AS layer, 'customers' AS table_name, count(*) AS row_count, 5 AS column_count FROM customers
UNION ALL SELECT 'bronze', 'loan_applications', count(*), 9 FROM loan_applications
UNION ALL SELECT 'bronze', 'disbursements', count(*), 6 FROM disbursements
UNION ALL SELECT 'bronze', 'installments', count(*), 7 FROM installments
UNION ALL
SELECT 'silver', table_name, row_count,
       CASE WHEN table_name = 'loan_applications' THEN 10 WHEN table_name LIKE '%installments' THEN 8 ELSE 6 END
FROM silver_build
