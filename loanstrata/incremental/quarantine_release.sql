-- uses: quarantine_landing, updated_disbursements
WITH updated_installments AS (
    FROM (FROM installments UNION ALL BY NAME FROM installment_updates)
    QUALIFY row_number() OVER (
        PARTITION BY installment_id ORDER BY updated_at DESC, update_id DESC, disbursement_id DESC) = 1
),
checked AS (
    SELECT 'disbursements' AS source_table, disbursement_id AS record_id, reason FROM updated_disbursements
    UNION ALL
    SELECT 'installments', installment_id,
           CASE WHEN i.disbursement_id IS NULL THEN 'null_parent'
                WHEN d.disbursement_id IS NULL THEN 'missing_parent'
                WHEN d.reason IS NOT NULL THEN 'quarantined_parent' END
    FROM updated_installments i LEFT JOIN updated_disbursements d ON d.disbursement_id = i.disbursement_id
)
SELECT source_table, record_id, b.reason AS reason_before, a.reason AS reason_after,
       CASE WHEN a.reason IS NULL THEN 'released' WHEN b.reason IS NULL THEN 'added' ELSE 'held' END AS outcome
FROM quarantine_landing b FULL JOIN (FROM checked WHERE reason IS NOT NULL) a USING (source_table, record_id)
WHERE record_id IS NOT NULL
