-- uses: checked_ledger_entries
SELECT disbursement_id, product, channel, applied_month,
       min(booked) FILTER (entry_type = 'WRITE_OFF') AS written_off_at, count(*) AS entry_count,
       coalesce(sum(money) FILTER (entry_type = 'WRITE_OFF'), 0) AS written_off_amount,
       coalesce(sum(money) FILTER (entry_type = 'RECOVERY'), 0) AS recovered_amount,
       round(written_off_amount - recovered_amount, 2) AS net_loss
FROM checked_ledger_entries
WHERE reason IS NULL AND booked <= DATE '2026-01-15'
GROUP BY disbursement_id, product, channel, applied_month
