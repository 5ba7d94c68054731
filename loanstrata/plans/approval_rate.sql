-- uses: application_segments
SELECT segment_type, segment_value,
       count(*) FILTER (status = 'APPROVED') AS approved_count,
       count(*) AS total_count,
       round(10000 * approved_count / total_count) / 10000 AS approval_rate
FROM application_segments
GROUP BY segment_type, segment_value
UNION ALL
SELECT 'total', 'ALL', NULL, 0, NULL WHERE NOT EXISTS (FROM application_segments)
