-- Every row of the four extracts as a list of its values.
SELECT 'customers' AS table_name, [*COLUMNS(*)] AS texts FROM customers
UNION ALL SELECT 'loan_applications', [*COLUMNS(*)] FROM loan_applications
UNION ALL SELECT 'disbursements', [*COLUMNS(*)] FROM disbursements
UNION ALL SELECT 'installments', [*COLUMNS(*)] FROM installments
