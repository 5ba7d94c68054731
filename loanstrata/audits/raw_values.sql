-- uses: raw_columns, raw_rows
-- Every value of the four extracts. An empty table has one row per column, with is_value false.
SELECT table_name, unnest(names) AS column_name, unnest(texts) AS text, texts IS NOT NULL AS is_value
FROM raw_columns LEFT JOIN raw_rows USING (table_name)
