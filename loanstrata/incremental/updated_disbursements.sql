-- Every payout after the whole feeds are applied, with the reason if it is quarantined.
SELECT disbursement_id,
       CASE WHEN application_id IS NULL THEN 'null_parent'
            WHEN application_id IN (SELECT application_id FROM loan_applications) THEN NULL
            WHEN application_id IN (SELECT application_id FROM application_updates) THEN NULL
            ELSE 'missing_parent' END AS reason
FROM (FROM disbursements UNION ALL BY NAME FROM disbursement_updates)
QUALIFY row_number() OVER (
    PARTITION BY disbursement_id ORDER BY updated_at DESC, update_id DESC, application_id DESC) = 1
