-- uses: key_conflicts
SELECT table_name, count(texts) AS row_count, count(texts) - count(DISTINCT texts) AS copy_count,
       count(texts) - count(texts[1]) AS null_id_count, count(DISTINCT texts[1]) AS id_count,
       (SELECT count(*) FROM key_conflicts k WHERE k.table_name = c.table_name) AS conflicting_id_count
FROM raw_columns c LEFT JOIN raw_rows USING (table_name)
GROUP BY c.table_name
