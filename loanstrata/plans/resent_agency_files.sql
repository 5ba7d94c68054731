SELECT file_name, min(file_name) OVER (PARTITION BY content) AS original_file_name, len(content) AS line_count
FROM (
    SELECT file_name, list((line_number, raw_line) ORDER BY line_number) AS content
    FROM application_lines GROUP BY file_name HAVING count(*) > 1
)
QUALIFY file_name <> original_file_name
