-- uses: profile_duplicates, silver_build
SELECT p.table_name, p.row_count AS raw_count,
       CASE WHEN p.table_name = 'loan_applications' THEN copy_count
            ELSE p.row_count - p.id_count - least(null_id_count, 1) END AS repeat_count,
       coalesce(q.row_count, 0) AS quarantined_count, s.row_count AS silver_count,
       raw_count = repeat_count + quarantined_count + silver_count AS is_balanced
FROM profile_duplicates p
JOIN silver_build s ON s.table_name = p.table_name
LEFT JOIN silver_build q ON q.table_name = 'quarantine_' || p.table_name
