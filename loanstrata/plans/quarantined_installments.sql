-- uses: checked_installments
SELECT * EXCLUDE (reason) FROM checked_installments WHERE reason IS NOT NULL
