-- uses: application_facts, silver_disbursements
SELECT disbursement_id, application_id, customer_id, product, channel, applied_month, disbursed_at,
       CASE WHEN isfinite(disbursed_amount) AND disbursed_amount >= 0 THEN disbursed_amount END AS disbursed_amount,
       CASE WHEN isfinite(annual_interest_rate) AND annual_interest_rate >= 0
            THEN annual_interest_rate END AS annual_interest_rate,
       d.term_months,
       CASE WHEN is_approved THEN (disbursed_at - applied_at)::INT END AS days_to_disbursement
FROM silver_disbursements d JOIN application_facts USING (application_id)
WHERE disbursement_id IS NOT NULL
