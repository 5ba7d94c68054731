-- uses: installment_facts
SELECT product, date_trunc('month', paid_at)::DATE AS paid_month, count(*) AS payment_count,
       count(*) FILTER (paid_amount IS NULL OR due_amount IS NULL) AS unreadable_count,
       count(*) FILTER (paid_amount < due_amount) AS short_count,
       coalesce(sum(due_amount - paid_amount) FILTER (paid_amount < due_amount), 0) AS short_amount,
       count(*) FILTER (paid_amount > due_amount) AS excess_count,
       coalesce(sum(paid_amount - due_amount) FILTER (paid_amount > due_amount), 0) AS excess_amount
FROM installment_facts
WHERE paid_at <= DATE '2026-01-15'
GROUP BY ALL
