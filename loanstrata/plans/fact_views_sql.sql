-- uses: loan_facts, installment_facts
SELECT l.product, days_to_disbursement, count(DISTINCT disbursement_id) AS loan_count,
       count(*) FILTER (is_due) AS due_count, count(*) FILTER (is_delinquent) AS delinquent_count,
       round(10000 * delinquent_count / nullif(due_count, 0)) / 10000 AS delinquency_rate
FROM loan_facts l LEFT JOIN installment_facts USING (disbursement_id)
GROUP BY l.product, days_to_disbursement
