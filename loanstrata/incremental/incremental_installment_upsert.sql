SELECT * EXCLUDE (batch_no)
FROM (
    FROM installments WHERE installment_id IS NOT NULL
    UNION ALL BY NAME
    FROM installment_updates u
    WHERE coalesce(updated_at > (SELECT max(updated_at) FROM installment_updates e WHERE e.batch_no < u.batch_no), true)
)
QUALIFY row_number() OVER (
    PARTITION BY installment_id
    ORDER BY updated_at DESC, update_id DESC, disbursement_id DESC, installment_number DESC, due_date DESC,
             due_amount DESC, paid_at DESC, paid_amount DESC) = 1
