-- uses: raw_values
WITH readings AS (
    SELECT table_name, column_name, text, count(text) AS n,
           CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_cast(text AS DATE) END AS iso,
           CASE WHEN regexp_full_match(text, '\d\d/\d\d/\d{4}')
            THEN try_strptime(text, '%d/%m/%Y')::DATE END AS day_first,
           CASE WHEN regexp_full_match(text, ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity) *')
            THEN try_cast(trim(text) AS DOUBLE) END AS number,
           CASE WHEN regexp_full_match(text, ' *[+-]?\d+ *')
            THEN try_cast(trim(text) AS INT) END AS whole,
           CASE WHEN column_name = 'disbursed_at' THEN coalesce(iso, day_first) IS NULL
                WHEN column_name LIKE '%\_at' ESCAPE '\' OR column_name LIKE '%date' THEN iso IS NULL
                WHEN column_name LIKE '%amount' OR column_name = 'annual_interest_rate' THEN number IS NULL
                WHEN column_name IN ('term_months', 'credit_score') THEN whole IS NULL END AS failed
    FROM raw_values
    GROUP BY table_name, column_name, text
)
SELECT table_name, column_name, sum(n)::BIGINT AS filled_count,
       coalesce(sum(n) FILTER (failed), 0)::BIGINT AS failed_count,
       first(text ORDER BY n DESC, text) FILTER (failed) AS commonest_failure
FROM readings
WHERE failed IS NOT NULL
GROUP BY ALL
