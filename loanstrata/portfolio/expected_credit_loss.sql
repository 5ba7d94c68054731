-- uses: pooled_roll_rates, overdue_aging
WITH RECURSIVE chances AS MATERIALIZED (FROM pooled_roll_rates),
reach (months, loan_state, default_chance) AS (
    SELECT DISTINCT 0, source, (source = '91+')::INT::DOUBLE FROM chances
    UNION ALL
    SELECT months + 1, source, CASE WHEN source = '91+' THEN 1 ELSE sum(chance * default_chance) END
    FROM reach JOIN chances ON target = loan_state
    WHERE months < 12
    GROUP BY months, source
)
SELECT product, loan_state, loan_count, open_amount, default_chance, open_amount * default_chance * 0.6 AS expected_loss
FROM overdue_aging JOIN reach USING (loan_state)
WHERE months = 12
