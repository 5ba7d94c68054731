-- uses: application_facts
WITH binned AS (
    SELECT applied_month, credit_score, bin, bin = coalesce(credit_score // 50 * 50, 1000) AS is_in_bin
    FROM application_facts, generate_series(300, 1000, 50) bins (bin)
    WHERE applied_month IS NOT NULL
),
baseline AS (
    SELECT bin, (count(*) FILTER (is_in_bin) + 0.5) / (count(*) + 7.5) AS b
    FROM binned WHERE applied_month < (SELECT min(applied_month) FROM binned) + INTERVAL 12 MONTH GROUP BY bin
),
months AS (
    SELECT applied_month, bin, count(*) AS n, avg(credit_score) AS mean_score,
           (count(*) FILTER (is_in_bin) + 0.5) / (count(*) + 7.5) AS m
    FROM binned GROUP BY applied_month, bin
)
SELECT applied_month, max(n) AS application_count, max(mean_score) AS mean_score,
       sum((m - b) * ln(m / b)) AS stability_index
FROM months JOIN baseline USING (bin)
GROUP BY applied_month
