-- uses: checked_ledger_entries
SELECT entry_id, disbursement_id, entry_type, booked_at, amount, reason
FROM checked_ledger_entries WHERE reason IS NOT NULL
