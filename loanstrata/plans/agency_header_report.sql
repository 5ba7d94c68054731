-- uses: agency_fields
WITH files AS (
    SELECT file_name, line_count, fields,
           ['application_id', 'customer_id', 'applied_at', 'product', 'channel', 'requested_amount', 'term_months',
            'credit_score', 'status'] AS expected,
           [n FOR n IN expected IF NOT list_contains(fields, n)] AS missing,
           [n FOR n, i IN fields IF NOT list_contains(expected, n) AND list_position(fields, n) = i] AS extra
    FROM (SELECT file_name, count(*) AS line_count FROM application_lines GROUP BY file_name)
    LEFT JOIN (FROM agency_fields WHERE line_number = 1) USING (file_name)
)
SELECT file_name, line_count,
       CASE WHEN fields IS NULL THEN 'unreadable'
            WHEN len(missing) > 0 THEN 'missing_columns'
            WHEN len(fields) > 9 THEN 'extra_columns'
            ELSE 'reordered' END AS problem,
       CASE WHEN fields IS NOT NULL THEN coalesce(array_to_string(missing, ','), '') END AS missing_columns,
       CASE WHEN fields IS NOT NULL THEN coalesce(array_to_string(extra, ','), '') END AS unknown_columns
FROM files
WHERE fields IS DISTINCT FROM expected
