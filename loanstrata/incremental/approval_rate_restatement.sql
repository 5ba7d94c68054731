-- uses: application_facts, stream_application_upsert
WITH after_feed AS (
    SELECT application_id, date_trunc('month', applied_at)::DATE AS applied_month, status
    FROM stream_application_upsert
    UNION ALL
    SELECT application_id, applied_month, status
    FROM application_facts ANTI JOIN stream_application_upsert USING (application_id)
),
sides AS (
    SELECT true AS is_before, b.applied_month, b.status, a.status AS later_status
    FROM application_facts b JOIN after_feed a USING (application_id)
    UNION ALL
    SELECT false, applied_month, status, NULL FROM after_feed
)
SELECT applied_month,
       count(*) FILTER (is_before) AS total_before,
       count(*) FILTER (is_before AND status = 'APPROVED') AS approved_before,
       round(10000 * approved_before / nullif(total_before, 0)) / 10000 AS rate_before,
       count(*) FILTER (NOT is_before) AS total_after,
       count(*) FILTER (NOT is_before AND status = 'APPROVED') AS approved_after,
       round(10000 * approved_after / nullif(total_after, 0)) / 10000 AS rate_after,
       count(*) FILTER (status = 'PENDING' AND later_status IN ('APPROVED', 'REJECTED')) AS decided_count
FROM sides
GROUP BY applied_month
