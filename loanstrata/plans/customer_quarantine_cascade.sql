-- uses: installment_facts
WITH rejected AS (SELECT application_id FROM application_facts ANTI JOIN customers USING (customer_id))
SELECT 'loan_applications' AS source_table, application_id AS record_id, application_id, customer_id
FROM application_facts SEMI JOIN rejected USING (application_id)
UNION ALL
SELECT 'disbursements', disbursement_id, application_id, customer_id
FROM loan_facts SEMI JOIN rejected USING (application_id)
UNION ALL
SELECT 'installments', installment_id, application_id, customer_id
FROM installment_facts SEMI JOIN rejected USING (application_id)
