-- uses: installment_facts
WITH loans AS (
    SELECT l.applied_month, min(due_date + 31) FILTER (paid_at IS NULL OR paid_at > due_date + 31) AS went_bad
    FROM loan_facts l LEFT JOIN installment_facts USING (disbursement_id)
    GROUP BY disbursement_id, l.applied_month
),
ages AS (
    SELECT *, last_day(applied_month + to_months(age_months)) AS month_end
    FROM (
        SELECT *, unnest(generate_series(0, datediff('month', applied_month, DATE '2026-01-15')))::INT AS age_months
        FROM loans
    )
)
SELECT applied_month, age_months, count(*) AS loan_count, count(*) FILTER (went_bad <= month_end) AS bad_count,
       round(10000 * bad_count / loan_count) / 10000 AS bad_rate
FROM ages
WHERE month_end <= DATE '2026-01-15'
GROUP BY applied_month, age_months
