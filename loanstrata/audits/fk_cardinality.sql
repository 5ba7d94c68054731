-- uses: installment_facts
WITH parents AS (
    SELECT 'customer_applications' AS relation, count(application_id) AS child_count
    FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL)
    LEFT JOIN application_facts USING (customer_id) GROUP BY customer_id
    UNION ALL
    SELECT 'application_disbursements', count(disbursement_id)
    FROM application_facts LEFT JOIN loan_facts USING (application_id) GROUP BY application_id
    UNION ALL
    SELECT 'disbursement_installments', count(installment_id)
    FROM loan_facts LEFT JOIN installment_facts USING (disbursement_id) GROUP BY disbursement_id
)
SELECT relation, child_count, count(*) AS parent_count,
       relation = 'application_disbursements' AND child_count > 1 AS breaks_model
FROM parents
GROUP BY relation, child_count
