-- uses: all_metrics
SELECT metric, count(*) AS row_count, count(*) - count(metric_value) AS null_count,
       count(*) FILTER (CASE WHEN metric = 'time_to_disbursement' THEN metric_value <= 0
                             ELSE metric_value < 0 OR metric_value > 1 END) AS violation_count,
       min(metric_value) AS least_value, max(metric_value) AS greatest_value,
       null_count = 0 AND violation_count = 0 AS passed
FROM all_metrics
GROUP BY metric
