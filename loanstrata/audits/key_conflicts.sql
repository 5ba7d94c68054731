-- uses: raw_columns, raw_rows
WITH ids AS (
    SELECT table_name, texts[1] AS record_id, count(*) AS row_count, list(DISTINCT texts) AS versions
    FROM raw_rows WHERE texts[1] IS NOT NULL GROUP BY ALL
)
SELECT table_name, record_id, row_count, len(versions) AS version_count,
       array_to_string([n FOR n, i IN names IF len([v FOR v IN versions IF v[i] IS DISTINCT FROM versions[1][i]]) > 0],
                       ',') AS differing_columns
FROM ids JOIN raw_columns USING (table_name)
WHERE len(versions) > 1
