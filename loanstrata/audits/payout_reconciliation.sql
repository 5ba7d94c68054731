-- uses: loan_facts
SELECT application_id, status, requested_amount, count(disbursement_id) AS loan_count,
       coalesce(sum(disbursed_amount), 0) AS disbursed_total,
       CASE WHEN loan_count > 0 AND NOT is_approved THEN 'not_approved'
            WHEN loan_count >= 2 THEN 'paid_twice'
            WHEN max(disbursed_amount) > requested_amount THEN 'overpaid'
            WHEN is_approved AND loan_count = 0 THEN 'not_paid' END AS issue
FROM application_facts LEFT JOIN loan_facts USING (application_id)
GROUP BY application_id, status, requested_amount, is_approved
HAVING issue IS NOT NULL
