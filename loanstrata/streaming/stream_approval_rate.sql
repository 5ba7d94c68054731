-- uses: stream_application_upsert
WITH segments AS (
    SELECT status,
           unnest(['total', 'product', 'channel', 'applied_month']) AS segment_type,
           unnest(['ALL', product, channel, strftime(applied_at, '%Y-%m-01')]) AS segment_value
    FROM stream_application_upsert
)
SELECT segment_type, segment_value, count(*) FILTER (status = 'APPROVED') AS approved_count, count(*) AS total_count,
       round(10000 * approved_count / total_count) / 10000 AS approval_rate
FROM segments
GROUP BY segment_type, segment_value
UNION ALL
SELECT 'total', 'ALL', NULL, 0, NULL WHERE NOT EXISTS (FROM segments)
