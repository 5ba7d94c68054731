-- uses: installment_facts
WITH stages AS (
    SELECT applied_month, channel, is_approved,
           application_id IN (SELECT application_id FROM loan_facts WHERE disbursed_at <= DATE '2026-01-15') AS got,
           application_id IN (SELECT application_id FROM installment_facts WHERE paid_at <= DATE '2026-01-15') AS pays,
           application_id IN (
               SELECT application_id FROM installment_facts WHERE paid_at IS NULL OR paid_at > DATE '2026-01-15'
           ) AS owes
    FROM application_facts
)
SELECT applied_month, channel, count(*) AS applied_count, count(*) FILTER (is_approved) AS approved_count,
       count(*) FILTER (is_approved AND got) AS disbursed_count,
       count(*) FILTER (is_approved AND got AND pays) AS paying_count,
       count(*) FILTER (is_approved AND got AND pays AND NOT owes) AS repaid_count
FROM stages
GROUP BY ALL
