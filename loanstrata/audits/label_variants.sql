-- uses: raw_values
SELECT column_name, text AS spelling,
       first(text) OVER (PARTITION BY column_name, upper(nfc_normalize(trim(text, ' ')))
                         ORDER BY count(*) DESC, text) AS usual_spelling,
       count(*) AS row_count
FROM raw_values
WHERE column_name IN ('province', 'segment', 'product', 'channel', 'status') AND trim(text, ' ') <> ''
GROUP BY column_name, text
QUALIFY spelling <> usual_spelling
