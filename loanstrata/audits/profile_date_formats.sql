-- uses: raw_values
WITH readings AS (
    SELECT column_name, text,
           CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_cast(text AS DATE) END AS iso,
           CASE WHEN regexp_full_match(text, '\d\d/\d\d/\d{4}')
            THEN try_strptime(text, '%d/%m/%Y')::DATE END AS day_first
    FROM raw_values
    WHERE is_value AND column_name IN ('created_at', 'birth_date', 'applied_at', 'disbursed_at', 'due_date', 'paid_at')
)
SELECT column_name,
       CASE WHEN text IS NULL THEN 'missing' WHEN iso IS NOT NULL THEN 'iso'
            WHEN day_first IS NOT NULL THEN 'day_first' ELSE 'other' END AS format_kind,
       count(*) AS row_count, min(coalesce(iso, day_first)) AS first_date, max(coalesce(iso, day_first)) AS last_date
FROM readings
GROUP BY ALL
