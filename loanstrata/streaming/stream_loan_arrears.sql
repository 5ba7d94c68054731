WITH newest AS (
    SELECT disbursement_id,
           CASE WHEN regexp_full_match(due_date, '\d{4}-\d\d-\d\d') THEN try_cast(due_date AS DATE) END AS due,
           CASE WHEN regexp_full_match(paid_at, '\d{4}-\d\d-\d\d') THEN try_cast(paid_at AS DATE) END AS paid,
           due <= DATE '2026-03-14' AS is_due,
           is_due AND (paid IS NULL OR paid > DATE '2026-03-14') AS is_delinquent
    FROM (FROM installments WHERE installment_id IS NOT NULL UNION ALL BY NAME FROM installment_updates)
    QUALIFY row_number() OVER (
        PARTITION BY installment_id
        ORDER BY updated_at DESC, update_id DESC, disbursement_id DESC, installment_number DESC, due_date DESC,
                 due_amount DESC, paid_at DESC) = 1
)
SELECT disbursement_id, count(*) AS installment_count, count(*) FILTER (is_due) AS due_count,
       count(*) FILTER (is_delinquent) AS delinquent_count, min(due) FILTER (is_delinquent) AS oldest_open_due_date
FROM newest
WHERE disbursement_id IS NOT NULL
GROUP BY disbursement_id
