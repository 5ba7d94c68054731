-- uses: loan_facts
WITH lags AS (
    SELECT product, channel, count(*) AS n, list(days_to_disbursement ORDER BY days_to_disbursement) AS days
    FROM loan_facts WHERE days_to_disbursement IS NOT NULL GROUP BY ALL
)
SELECT product, channel, n AS loan_count, days[1] AS min_days, days[(50 * n + 99) // 100] AS p50_days,
       days[(90 * n + 99) // 100] AS p90_days, days[(99 * n + 99) // 100] AS p99_days, days[n] AS max_days
FROM lags
