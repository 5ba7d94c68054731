-- uses: installment_facts
SELECT disbursement_id, l.application_id, l.customer_id, l.product,
       count(*) FILTER (is_due) AS due_count, count(*) FILTER (is_delinquent) AS delinquent_count,
       coalesce(sum(due_amount) FILTER (is_open), 0) AS open_amount,
       coalesce(sum(due_amount) FILTER (is_delinquent), 0) AS overdue_amount,
       coalesce(max(days), 0) AS days_past_due,
       CASE WHEN count(due_date) = 0 THEN 'no_schedule'
            WHEN NOT bool_or(is_open) THEN 'closed'
            WHEN max(days) > 90 THEN '91+' WHEN max(days) > 60 THEN '61-90'
            WHEN max(days) > 30 THEN '31-60' WHEN max(days) > 0 THEN '1-30'
            ELSE 'current' END AS loan_state
FROM loan_facts l
LEFT JOIN (
    SELECT *, days_past_due AS days, paid_at IS NULL OR paid_at > DATE '2026-01-15' AS is_open
    FROM installment_facts WHERE due_date IS NOT NULL
) USING (disbursement_id)
WHERE disbursed_at <= DATE '2026-01-15'
GROUP BY disbursement_id, l.application_id, l.customer_id, l.product
