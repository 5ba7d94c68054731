-- uses: approval_rate, time_to_disbursement, delinquency_rate
SELECT 'approval_rate' AS metric, segment_type, segment_value,
       approved_count AS hit_count, total_count AS base_count, approval_rate AS metric_value
FROM approval_rate
UNION ALL
SELECT 'time_to_disbursement', segment_type, segment_value, NULL, disbursed_count, avg_days_to_disbursement
FROM time_to_disbursement
UNION ALL
SELECT 'delinquency_rate', * FROM delinquency_rate
