-- uses: installment_facts
SELECT applied_month, channel, count(*) AS observed_count,
       count(*) FILTER (paid_at IS NULL OR paid_at - due_date > 30) AS default_count,
       round(10000 * default_count / observed_count) / 10000 AS default_rate
FROM (
    FROM installment_facts WHERE due_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY disbursement_id ORDER BY due_date, installment_id) = 1
)
WHERE due_date + 30 <= DATE '2026-01-15'
GROUP BY applied_month, channel
