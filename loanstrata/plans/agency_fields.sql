-- The fields of every line that is not blank; null if the line breaks the quoting rule.
WITH stripped AS (
    SELECT file_name, line_number,
           regexp_replace(
               CASE WHEN line_number = 1 THEN regexp_replace(raw_line, '^\x{FEFF}', '') ELSE raw_line END,
               '\r$', '') AS line
    FROM application_lines
)
SELECT file_name, line_number,
       CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+') THEN [
           nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
           FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1)
       ] END AS fields
FROM stripped
WHERE trim(line, ' ') <> ''
