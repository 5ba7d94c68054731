SELECT DISTINCT a.update_id AS approval_update_id, p.update_id AS payout_update_id, application_id, disbursement_id,
       (epoch_us(p.updated_at) - epoch_us(a.updated_at)) // 1000000 AS wait_seconds
FROM application_updates a JOIN disbursement_updates p USING (application_id)
WHERE status = 'APPROVED' AND p.updated_at BETWEEN a.updated_at AND a.updated_at + INTERVAL 21 DAY
