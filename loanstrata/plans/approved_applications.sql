-- uses: silver_applications
SELECT * FROM silver_applications WHERE status = 'APPROVED'
