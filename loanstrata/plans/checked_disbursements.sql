-- One typed row per id, with the reason if it is quarantined.
SELECT disbursement_id, application_id,
       coalesce(
           CASE WHEN regexp_full_match(disbursed_at, '\d{4}-\d\d-\d\d') THEN try_cast(disbursed_at AS DATE) END,
           CASE WHEN regexp_full_match(disbursed_at, '\d\d/\d\d/\d{4}')
            THEN try_strptime(disbursed_at, '%d/%m/%Y')::DATE END) AS disbursed_at,
       CASE WHEN regexp_full_match(disbursed_amount, ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity) *')
            THEN try_cast(trim(disbursed_amount) AS DOUBLE) END AS disbursed_amount,
       CASE WHEN regexp_full_match(rate, ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity) *')
            THEN try_cast(trim(rate) AS DOUBLE) END AS annual_interest_rate,
       CASE WHEN regexp_full_match(term_months, ' *[+-]?\d+ *')
            THEN try_cast(trim(term_months) AS INT) END AS term_months,
       CASE WHEN application_id IS NULL THEN 'null_parent'
            WHEN NOT EXISTS (FROM loan_applications a WHERE a.application_id = d.application_id)
            THEN 'missing_parent' END AS reason
FROM (
    SELECT *, annual_interest_rate AS rate FROM disbursements
    QUALIFY row_number() OVER (
        PARTITION BY disbursement_id
        ORDER BY application_id DESC, disbursed_at DESC, disbursed_amount DESC, rate DESC, term_months DESC) = 1
) d
