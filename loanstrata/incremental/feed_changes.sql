-- The distinct rows of the four feeds, each with the watermark that its batch was loaded against.
WITH changes (table_name, feed_name, record_id, update_id, batch_no, updated_at) AS (
    SELECT 'customers', 'customer_updates', customer_id, update_id, batch_no, updated_at FROM customer_updates
    UNION
    SELECT 'loan_applications', 'application_updates', application_id, update_id, batch_no, updated_at
    FROM application_updates
    UNION
    SELECT 'disbursements', 'disbursement_updates', disbursement_id, update_id, batch_no, updated_at
    FROM disbursement_updates
    UNION
    SELECT 'installments', 'installment_updates', installment_id, update_id, batch_no, updated_at
    FROM installment_updates
)
SELECT *, coalesce(updated_at > watermark, true) AS is_pulled
FROM (
    SELECT *, (SELECT max(updated_at) FROM changes e WHERE e.feed_name = c.feed_name AND e.batch_no < c.batch_no)
                  AS watermark
    FROM changes c
)
