-- uses: metric_inputs, silver_customers
WITH grouped AS (
    SELECT metric, is_hit, days,
           unnest(['province', 'segment', 'birth_decade']) AS segment_type,
           unnest([province, segment, (year(birth_date) // 10 * 10)::VARCHAR]) AS segment_value
    FROM metric_inputs LEFT JOIN silver_customers USING (customer_id)
)
SELECT metric, segment_type, segment_value,
       CASE WHEN metric <> 'time_to_disbursement' THEN count(*) FILTER (is_hit) END AS hit_count,
       count(*) AS base_count,
       coalesce(round(10000 * hit_count / base_count) / 10000, round(100 * sum(days) / count(days)) / 100)
           AS metric_value
FROM grouped
GROUP BY metric, segment_type, segment_value
