-- uses: silver_customers, loan_snapshot
SELECT c.customer_id, province, segment, count(DISTINCT a.application_id) AS application_count,
       count(DISTINCT a.application_id) FILTER (is_approved) AS approved_count, max(applied_at) AS last_applied_at,
       count(disbursement_id) AS loan_count, coalesce(sum(open_amount), 0) AS open_amount,
       coalesce(sum(overdue_amount), 0) AS overdue_amount, coalesce(max(days_past_due), 0) AS max_days_past_due
FROM silver_customers c
LEFT JOIN application_facts a ON a.customer_id = c.customer_id
LEFT JOIN loan_snapshot l ON l.application_id = a.application_id
WHERE c.customer_id IS NOT NULL
GROUP BY ALL
