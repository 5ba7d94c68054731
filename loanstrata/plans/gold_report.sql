-- uses: all_metrics
SELECT metric,
       (row_number() OVER (PARTITION BY metric ORDER BY segment_type, segment_value NULLS FIRST))::INT AS row_no,
       * EXCLUDE (metric)
FROM all_metrics
QUALIFY row_no <= 50
