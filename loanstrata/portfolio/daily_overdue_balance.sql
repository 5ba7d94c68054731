-- uses: installment_facts
WITH days AS (
    SELECT product, unnest(generate_series(min(due_date), DATE '2026-01-15', INTERVAL 1 DAY))::DATE AS balance_date
    FROM installment_facts WHERE is_due GROUP BY product
)
SELECT d.product, balance_date, count(installment_id) AS overdue_count, coalesce(sum(due_amount), 0) AS overdue_amount
FROM days d
LEFT JOIN (FROM installment_facts WHERE paid_at IS NULL OR paid_at > due_date) i
    ON i.product IS NOT DISTINCT FROM d.product
   AND due_date <= balance_date AND coalesce(paid_at, DATE 'infinity') > balance_date
GROUP BY ALL
