-- uses: silver_disbursements
-- One typed row per id, with the reason if it is quarantined.
SELECT installment_id, disbursement_id, installment_number,
       CASE WHEN regexp_full_match(due_date, '\d{4}-\d\d-\d\d') THEN try_cast(due_date AS DATE) END AS due_date,
       CASE WHEN regexp_full_match(due_amount, ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity) *')
            THEN try_cast(trim(due_amount) AS DOUBLE) END AS due_amount,
       CASE WHEN regexp_full_match(paid_at, '\d{4}-\d\d-\d\d') THEN try_cast(paid_at AS DATE) END AS paid_at,
       CASE WHEN regexp_full_match(paid_amount, ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity) *')
            THEN try_cast(trim(paid_amount) AS DOUBLE) END AS paid_amount,
       CASE WHEN regexp_full_match(i.paid_at, '\d{4}-\d\d-\d\d') THEN try_cast(i.paid_at AS DATE) END
           IS NOT NULL AS is_paid,
       CASE WHEN disbursement_id IS NULL THEN 'null_parent'
            WHEN disbursement_id IN (SELECT disbursement_id FROM silver_disbursements) THEN NULL
            WHEN disbursement_id IN (SELECT disbursement_id FROM disbursements) THEN 'quarantined_parent'
            ELSE 'missing_parent' END AS reason
FROM (
    SELECT * FROM installments
    QUALIFY row_number() OVER (
        PARTITION BY installment_id
        ORDER BY disbursement_id DESC, installment_number DESC, due_date DESC, due_amount DESC, paid_at DESC,
                 paid_amount DESC) = 1
) i
