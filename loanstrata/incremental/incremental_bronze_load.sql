-- uses: feed_changes, raw_rows
WITH extracted AS (SELECT DISTINCT table_name, texts[1] AS record_id FROM raw_rows WHERE texts[1] IS NOT NULL),
arrivals AS (
    SELECT table_name, record_id, min(batch_no) AS first_batch
    FROM feed_changes ANTI JOIN extracted USING (table_name, record_id)
    WHERE is_pulled GROUP BY ALL
),
loads AS (
    SELECT table_name, batch_no,
           count(*) FILTER (is_pulled) AS pulled_count,
           count(*) FILTER (NOT is_pulled) AS skipped_count,
           count(DISTINCT record_id) FILTER (first_batch = batch_no) AS inserted_count,
           count(DISTINCT record_id) FILTER (is_pulled AND first_batch IS DISTINCT FROM batch_no) AS updated_count,
           greatest(max(updated_at), max(watermark)) AS watermark
    FROM feed_changes LEFT JOIN arrivals USING (table_name, record_id)
    GROUP BY table_name, batch_no
)
SELECT * EXCLUDE (watermark),
       (SELECT count(*) FROM extracted e WHERE e.table_name = l.table_name)
           + (SELECT count(*) FROM arrivals a WHERE a.table_name = l.table_name AND first_batch <= batch_no)
           AS stored_count,
       watermark
FROM loads l
