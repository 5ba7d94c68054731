-- uses: installment_facts
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY disbursement_id ORDER BY due_date, installment_id) AS place,
           count(*) OVER (PARTITION BY disbursement_id) AS last_place
    FROM installment_facts WHERE is_due
),
late AS (
    SELECT *, place - row_number() OVER (PARTITION BY disbursement_id ORDER BY place) AS run
    FROM ordered WHERE paid_at IS NULL OR paid_at > due_date
)
SELECT disbursement_id, arg_min(installment_id, place) AS first_installment_id, min(due_date) AS first_due_date,
       max(due_date) AS last_due_date, count(*) AS streak_length, count(*) FILTER (is_delinquent) AS delinquent_count,
       max(place) = max(last_place) AS is_ongoing
FROM late
GROUP BY disbursement_id, run
HAVING count(*) >= 2
