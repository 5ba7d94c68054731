-- uses: installment_facts
WITH numbered AS (
    SELECT disbursement_id, term_months, installment_id,
           CASE WHEN installment_number BETWEEN 1 AND term_months THEN installment_number END AS expected_number
    FROM loan_facts LEFT JOIN installment_facts USING (disbursement_id)
)
SELECT disbursement_id, term_months, count(installment_id) AS installment_count,
       CASE WHEN term_months >= 1 THEN term_months ELSE 0 END - count(DISTINCT expected_number) AS missing_count,
       count(expected_number) - count(DISTINCT expected_number) AS repeated_count,
       count(installment_id) FILTER (expected_number IS NULL) AS stray_count
FROM numbered
GROUP BY disbursement_id, term_months
HAVING missing_count + repeated_count + stray_count > 0
