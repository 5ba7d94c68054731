-- uses: updated_disbursements
SELECT update_id, installment_id, u.disbursement_id, due AS due_date, paid AS paid_at, paid IS NOT NULL AS is_paid,
       CASE WHEN u.disbursement_id IS NULL THEN 'null_parent'
            WHEN d.disbursement_id IS NULL THEN 'missing_parent'
            WHEN reason IS NOT NULL THEN 'quarantined_parent'
            ELSE 'clean' END AS route
FROM (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(due_date, '\d{4}-\d\d-\d\d') THEN try_cast(due_date AS DATE) END AS due,
           CASE WHEN regexp_full_match(paid_at, '\d{4}-\d\d-\d\d') THEN try_cast(paid_at AS DATE) END AS paid
    FROM installment_updates
) u
LEFT JOIN updated_disbursements d ON d.disbursement_id = u.disbursement_id
