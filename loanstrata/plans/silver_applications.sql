-- uses: typed_applications
SELECT application_id, customer_id, applied_at, product, channel,
       CASE WHEN amount < 0 THEN NULL ELSE amount END AS requested_amount,
       term_months, credit_score, status,
       amount IS NULL OR amount < 0 AS is_requested_amount_invalid
FROM typed_applications
