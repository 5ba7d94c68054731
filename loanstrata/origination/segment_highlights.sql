-- uses: all_metrics
WITH totals AS (
    SELECT metric, base_count AS total_base, metric_value AS total_value FROM all_metrics WHERE segment_type = 'total'
),
placed AS (
    SELECT *, count(*) OVER (PARTITION BY metric, segment_type) AS places,
           row_number() OVER (
               PARTITION BY metric, segment_type ORDER BY metric_value, base_count, segment_value) AS place
    FROM all_metrics JOIN totals USING (metric)
    WHERE segment_type <> 'total' AND segment_value IS NOT NULL AND metric_value IS NOT NULL
)
SELECT metric, segment_type, extreme, segment_value, base_count, metric_value, total_value,
       base_count < total_base * 0.005::DOUBLE AS is_small
FROM (
    SELECT *, 'lowest' AS extreme FROM placed WHERE place = 1
    UNION ALL
    SELECT *, 'highest' FROM placed WHERE place = places
)
