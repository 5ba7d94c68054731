-- uses: customer_history
SELECT DISTINCT update_id, application_id, u.customer_id, updated_at, version_no, province, segment
FROM application_updates u
LEFT JOIN customer_history h
    ON h.customer_id = u.customer_id
   AND (valid_from IS NULL OR valid_from <= updated_at)
   AND (valid_to IS NULL OR valid_to > updated_at)
