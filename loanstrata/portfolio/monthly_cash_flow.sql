-- uses: installment_facts
WITH flows (product, flow_date, kind, amount) AS (
    SELECT product, disbursed_at, 'disbursed', disbursed_amount FROM loan_facts WHERE disbursed_at <= DATE '2026-01-15'
    UNION ALL
    SELECT product, due_date, 'scheduled', due_amount FROM installment_facts
    UNION ALL
    SELECT product, due_date, 'open', due_amount
    FROM installment_facts WHERE paid_at IS NULL OR paid_at > DATE '2026-01-15'
    UNION ALL
    SELECT product, paid_at, 'collected', paid_amount FROM installment_facts WHERE paid_at <= DATE '2026-01-15'
)
SELECT *, sum(collected_amount) OVER (PARTITION BY product ORDER BY flow_month) AS collected_to_date
FROM (
    SELECT product, date_trunc('month', flow_date)::DATE AS flow_month,
           coalesce(sum(amount) FILTER (kind = 'disbursed'), 0) AS disbursed_amount,
           coalesce(sum(amount) FILTER (kind = 'scheduled'), 0) AS scheduled_amount,
           coalesce(sum(amount) FILTER (kind = 'open'), 0) AS open_amount,
           coalesce(sum(amount) FILTER (kind = 'collected'), 0) AS collected_amount
    FROM flows WHERE flow_date IS NOT NULL GROUP BY ALL
)
