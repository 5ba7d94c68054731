-- uses: installment_facts
WITH loans AS (
    SELECT applied_month, product, max(due_date) - max(paid_at) AS days,
           count(*) FILTER (paid_at <= DATE '2026-01-15') = count(*) AND days > 30 AS is_early
    FROM installment_facts
    WHERE disbursement_id IN (SELECT disbursement_id FROM loan_facts WHERE disbursed_at <= DATE '2026-01-15')
    GROUP BY disbursement_id, applied_month, product
    HAVING count(due_date) > 0
)
SELECT applied_month, product, count(*) AS loan_count, count(*) FILTER (is_early) AS early_count,
       avg(days) FILTER (is_early) AS mean_days_early, round(10000 * early_count / loan_count) / 10000 AS early_rate
FROM loans
GROUP BY applied_month, product
