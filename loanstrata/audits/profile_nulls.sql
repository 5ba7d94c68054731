-- uses: raw_values
SELECT table_name, column_name,
       count(*) FILTER (is_value) AS row_count,
       count(*) FILTER (is_value AND text IS NULL) AS null_count,
       count(*) FILTER (trim(text, ' ') = '') AS blank_count,
       count(*) FILTER (trim(text, ' ') <> '' AND (text LIKE ' %' OR text LIKE '% ')) AS padded_count,
       max(length(text))::INT AS max_length
FROM raw_values
GROUP BY ALL
