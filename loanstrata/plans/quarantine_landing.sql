-- uses: checked_disbursements, checked_installments
SELECT 'disbursements' AS source_table, disbursement_id AS record_id, application_id AS parent_id, reason
FROM checked_disbursements WHERE reason IS NOT NULL
UNION ALL
SELECT 'installments', installment_id, disbursement_id, reason FROM checked_installments WHERE reason IS NOT NULL
