-- uses: silver_applications, silver_installments
WITH dates AS (
    SELECT applied_at AS d FROM silver_applications
    UNION ALL SELECT disbursed_at FROM silver_disbursements
    UNION ALL SELECT due_date FROM silver_installments
)
SELECT strftime(d, '%Y%m%d') AS date_key, d::DATE AS full_date, year(d)::INT AS year, month(d)::INT AS month,
       strftime(d, '%b') AS month_name, quarter(d)::INT AS quarter
FROM (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS d FROM dates)
