-- uses: agency_fields
SELECT l.file_name, l.line_number,
       l.fields[list_position(h.fields, 'application_id')] AS application_id,
       l.fields[list_position(h.fields, 'customer_id')] AS customer_id,
       l.fields[list_position(h.fields, 'applied_at')] AS applied_at,
       l.fields[list_position(h.fields, 'product')] AS product,
       l.fields[list_position(h.fields, 'channel')] AS channel,
       l.fields[list_position(h.fields, 'requested_amount')] AS requested_amount,
       l.fields[list_position(h.fields, 'term_months')] AS term_months,
       l.fields[list_position(h.fields, 'credit_score')] AS credit_score,
       l.fields[list_position(h.fields, 'status')] AS status,
       CASE WHEN l.fields IS NULL OR h.fields IS NULL THEN 'broken'
            WHEN len(l.fields) < len(h.fields) THEN 'short'
            WHEN len(l.fields) > len(h.fields) THEN 'long'
            ELSE 'ok' END AS shape
FROM agency_fields l
LEFT JOIN (FROM agency_fields WHERE line_number = 1) h USING (file_name)
WHERE l.line_number <> 1
