-- uses: typed_application_updates
SELECT updated_at::DATE AS update_date, count(*) AS received_count, count(DISTINCT update_id) AS update_count,
       count(DISTINCT update_id) FILTER (is_requested_amount_invalid) AS invalid_amount_count,
       count(DISTINCT update_id) FILTER (applied_at IS NULL) AS undated_count,
       count(DISTINCT update_id) FILTER (status IS NULL OR status NOT IN ('APPROVED', 'REJECTED', 'PENDING'))
           AS unknown_status_count
FROM typed_application_updates
GROUP BY update_date
