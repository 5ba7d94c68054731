-- uses: feed_changes
SELECT feed_name, update_id, batch_no, record_id,
       (epoch_us(watermark) - epoch_us(updated_at)) // 1000000 AS seconds_behind,
       row_number() OVER (PARTITION BY feed_name, record_id ORDER BY updated_at DESC, update_id DESC) = 1 AS is_lost
FROM feed_changes
QUALIFY NOT is_pulled
