-- Distinct raw applications, typed. The greatest row of an id has place 1.
SELECT application_id, customer_id,
       CASE WHEN regexp_full_match(applied_at, '\d{4}-\d\d-\d\d') THEN try_cast(applied_at AS DATE) END AS applied_at,
       product, channel,
       CASE WHEN regexp_full_match(requested_amount, ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity) *')
            THEN try_cast(trim(requested_amount) AS DOUBLE) END AS amount,
       CASE WHEN regexp_full_match(term_months, ' *[+-]?\d+ *')
            THEN try_cast(trim(term_months) AS INT) END AS term_months,
       CASE WHEN regexp_full_match(credit_score, ' *[+-]?\d+ *')
            THEN try_cast(trim(credit_score) AS INT) END AS credit_score,
       status,
       row_number() OVER (
           PARTITION BY application_id
           ORDER BY customer_id DESC, a.applied_at DESC, product DESC, channel DESC, requested_amount DESC,
                    a.term_months DESC, a.credit_score DESC, status DESC) AS place
FROM (SELECT DISTINCT * FROM loan_applications) a
