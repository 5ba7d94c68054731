-- uses: installment_facts
-- Solved by bisection between the least and the greatest plausible factor.
WITH RECURSIVE loans AS MATERIALIZED (
    SELECT disbursement_id, annual_interest_rate, disbursed_amount,
           list([due_amount, (due_date - disbursed_at) / 365]) AS flows
    FROM loan_facts JOIN installment_facts USING (disbursement_id)
    WHERE disbursed_amount > 0 AND due_amount > 0 AND due_date > disbursed_at
    GROUP BY ALL
),
search (disbursement_id, step, x) AS (
    SELECT disbursement_id, 32::DOUBLE, 64::DOUBLE FROM loans
    UNION ALL
    SELECT disbursement_id, step / 2,
           CASE WHEN list_sum([f[1] * pow(x, -f[2]) FOR f IN flows]) > disbursed_amount THEN x + step ELSE x - step END
    FROM search JOIN loans USING (disbursement_id)
    WHERE step > 1e-14
)
SELECT disbursement_id, annual_interest_rate, len(flows) AS flow_count,
       CASE WHEN x BETWEEN 0.01 AND 100 THEN x END AS annual_factor
FROM loans JOIN search USING (disbursement_id)
WHERE step <= 1e-14
