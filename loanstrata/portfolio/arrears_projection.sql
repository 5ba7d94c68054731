-- uses: pooled_roll_rates, loan_snapshot
WITH RECURSIVE chances AS MATERIALIZED (FROM pooled_roll_rates),
path (months_ahead, loan_state, expected_loans) AS (
    SELECT 0, source, count(disbursement_id)::DOUBLE
    FROM (SELECT DISTINCT source FROM chances) LEFT JOIN loan_snapshot ON loan_state = source AND source <> 'closed'
    GROUP BY source
    UNION ALL
    SELECT months_ahead + 1, target, sum(expected_loans * chance)
    FROM path JOIN chances ON source = loan_state
    WHERE months_ahead < 36
    GROUP BY months_ahead, target
)
SELECT * FROM path
