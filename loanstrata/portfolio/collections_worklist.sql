-- uses: silver_customers, loan_snapshot
SELECT region AS province,
       (row_number() OVER (PARTITION BY region ORDER BY amount DESC, days_past_due DESC, disbursement_id))::INT
           AS priority,
       disbursement_id, customer_id, amount AS overdue_amount, days_past_due
FROM (
    SELECT *, coalesce(province, 'UNKNOWN') AS region, round(overdue_amount, 2) AS amount
    FROM loan_snapshot LEFT JOIN silver_customers USING (customer_id)
    WHERE delinquent_count > 0
)
QUALIFY priority <= 25
