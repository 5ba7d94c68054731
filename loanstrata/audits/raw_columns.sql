-- The columns of the four extracts, in table order.
SELECT 'customers' AS table_name, ['customer_id', 'created_at', 'birth_date', 'province', 'segment'] AS names
UNION ALL
SELECT 'loan_applications', ['application_id', 'customer_id', 'applied_at', 'product', 'channel', 'requested_amount',
                             'term_months', 'credit_score', 'status']
UNION ALL
SELECT 'disbursements', ['disbursement_id', 'application_id', 'disbursed_at', 'disbursed_amount',
                         'annual_interest_rate', 'term_months']
UNION ALL
SELECT 'installments', ['installment_id', 'disbursement_id', 'installment_number', 'due_date', 'due_amount',
                        'paid_at', 'paid_amount']
