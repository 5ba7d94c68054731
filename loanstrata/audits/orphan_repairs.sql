-- uses: application_facts, checked_disbursements, checked_installments
WITH children (source_table, record_id, parent_id) AS (
    SELECT 'loan_applications', application_id, customer_id FROM application_facts
    UNION ALL SELECT 'disbursements', disbursement_id, application_id FROM checked_disbursements
    UNION ALL SELECT 'installments', installment_id, disbursement_id FROM checked_installments
),
parents (source_table, id) AS (
    SELECT 'loan_applications', customer_id FROM customers
    UNION SELECT 'disbursements', application_id FROM loan_applications
    UNION SELECT 'installments', disbursement_id FROM disbursements
)
SELECT c.source_table, record_id, parent_id, min(id) AS suggested_parent_id
FROM children c JOIN parents p ON p.source_table = c.source_table AND upper(trim(id, ' ')) = upper(trim(parent_id, ' '))
WHERE record_id IS NOT NULL
GROUP BY ALL
HAVING count(*) = 1 AND min(id) <> parent_id
