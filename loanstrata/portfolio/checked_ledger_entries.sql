-- uses: loan_facts
SELECT DISTINCT *,
       CASE WHEN regexp_full_match(booked_at, '\d{4}-\d\d-\d\d') THEN try_cast(booked_at AS DATE) END AS booked,
       CASE WHEN regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(amount) AS DOUBLE) END AS money,
       CASE WHEN booked IS NULL THEN 'unreadable_date'
            WHEN NOT coalesce(isfinite(money) AND money >= 0, false) THEN 'unusable_amount'
            WHEN coalesce(entry_type, '') NOT IN ('WRITE_OFF', 'RECOVERY') THEN 'unknown_type'
            WHEN application_id IS NULL THEN 'unknown_loan' END AS reason
FROM loss_ledger LEFT JOIN loan_facts USING (disbursement_id)
