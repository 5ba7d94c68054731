-- uses: loan_facts, silver_installments
SELECT installment_id, disbursement_id, application_id, customer_id, product, channel, applied_month,
       CASE WHEN regexp_full_match(installment_number, ' *[+-]?\d+ *')
            THEN try_cast(trim(installment_number) AS INT) END AS installment_number,
       due_date,
       CASE WHEN isfinite(due_amount) AND due_amount >= 0 THEN due_amount END AS due_amount,
       paid_at,
       CASE WHEN isfinite(paid_amount) AND paid_amount >= 0 THEN paid_amount END AS paid_amount,
       due_date IS NOT NULL AND due_date <= DATE '2026-01-15' AS is_due,
       is_due AND (paid_at IS NULL OR paid_at > DATE '2026-01-15') AS is_delinquent,
       CASE WHEN is_delinquent THEN (DATE '2026-01-15' - due_date)::INT ELSE 0 END AS days_past_due
FROM silver_installments JOIN loan_facts USING (disbursement_id)
WHERE installment_id IS NOT NULL
