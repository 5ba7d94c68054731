-- uses: installment_facts
WITH month_ends AS (
    SELECT last_day(unnest(generate_series(DATE '2024-12-01', DATE '2025-12-01', INTERVAL 1 MONTH))) AS month_end
),
states AS (
    SELECT disbursement_id, month_end,
           max(month_end - due_date) FILTER (paid_at IS NULL OR paid_at > month_end) AS days,
           CASE WHEN days IS NULL THEN 'closed' WHEN days > 90 THEN '91+' WHEN days > 60 THEN '61-90'
                WHEN days > 30 THEN '31-60' WHEN days > 0 THEN '1-30' ELSE 'current' END AS state
    FROM loan_facts JOIN installment_facts USING (disbursement_id) JOIN month_ends ON disbursed_at <= month_end
    WHERE due_date IS NOT NULL
    GROUP BY disbursement_id, month_end
)
SELECT *, loan_count / sum(loan_count) OVER (PARTITION BY month_end, from_state) AS roll_rate
FROM (
    SELECT b.month_end, a.state AS from_state, b.state AS to_state, count(*) AS loan_count
    FROM states a JOIN states b ON b.disbursement_id = a.disbursement_id AND b.month_end = last_day(a.month_end + 1)
    WHERE a.state <> 'closed'
    GROUP BY ALL
)
