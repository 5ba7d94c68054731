-- uses: loan_snapshot
SELECT *, open_amount / nullif(sum(open_amount) OVER (PARTITION BY product), 0) AS open_share
FROM (
    SELECT product, loan_state, count(*) AS loan_count, count(DISTINCT customer_id) AS borrower_count,
           sum(open_amount) AS open_amount, sum(overdue_amount) AS overdue_amount
    FROM loan_snapshot WHERE loan_state NOT IN ('closed', 'no_schedule') GROUP BY ALL
)
