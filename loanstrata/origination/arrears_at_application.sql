-- uses: installment_facts
WITH standing AS (
    SELECT a.customer_id, applied_at, count(installment_id) AS due_count,
           count(installment_id) FILTER (paid_at IS NULL OR paid_at > applied_at) AS delinquent_count
    FROM (SELECT DISTINCT customer_id, applied_at FROM application_facts) a
    LEFT JOIN installment_facts i ON i.customer_id = a.customer_id AND due_date <= applied_at
    GROUP BY ALL
)
SELECT application_id, customer_id, applied_at, is_approved, due_count, delinquent_count
FROM application_facts JOIN standing USING (customer_id, applied_at)
