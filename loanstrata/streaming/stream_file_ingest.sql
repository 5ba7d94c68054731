-- uses: application_file_load
SELECT application_id, customer_id,
       CASE WHEN regexp_full_match(applied_at, '\d{4}-\d\d-\d\d') THEN try_cast(applied_at AS DATE) END AS applied_at,
       product, channel,
       CASE WHEN amount < 0 THEN NULL ELSE amount END AS requested_amount,
       CASE WHEN regexp_full_match(term_months, ' *[+-]?\d+ *')
            THEN try_cast(trim(term_months) AS INT) END AS term_months,
       CASE WHEN regexp_full_match(credit_score, ' *[+-]?\d+ *')
            THEN try_cast(trim(credit_score) AS INT) END AS credit_score,
       status, amount IS NULL OR amount < 0 AS is_requested_amount_invalid
FROM (
    SELECT DISTINCT * EXCLUDE (file_name, line_number, shape),
       CASE WHEN regexp_full_match(requested_amount, ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity) *')
            THEN try_cast(trim(requested_amount) AS DOUBLE) END AS amount
    FROM application_file_load
    WHERE shape <> 'broken'
)
