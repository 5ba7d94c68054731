-- uses: checked_disbursements
SELECT * EXCLUDE (reason) FROM checked_disbursements WHERE reason IS NOT NULL
