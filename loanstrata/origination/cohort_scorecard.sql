-- uses: metric_inputs
SELECT grouping(applied_month) = 0 AS by_month, grouping(product) = 0 AS by_product,
       grouping(channel) = 0 AS by_channel, applied_month, product, channel,
       count(*) FILTER (metric = 'approval_rate') AS total_count,
       count(*) FILTER (metric = 'approval_rate' AND is_hit) AS approved_count,
       round(10000 * approved_count / total_count) / 10000 AS approval_rate,
       count(*) FILTER (metric = 'time_to_disbursement') AS disbursed_count,
       round(100 * sum(days) / count(days)) / 100 AS avg_days_to_disbursement,
       count(*) FILTER (metric = 'delinquency_rate') AS due_count,
       count(*) FILTER (metric = 'delinquency_rate' AND is_hit) AS delinquent_count,
       round(10000 * delinquent_count / nullif(due_count, 0)) / 10000 AS delinquency_rate
FROM (SELECT *, date_trunc('month', applied_at)::DATE AS applied_month FROM metric_inputs)
GROUP BY CUBE (applied_month, product, channel)
HAVING total_count > 0
