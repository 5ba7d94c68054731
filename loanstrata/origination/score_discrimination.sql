-- uses: loan_snapshot
WITH ranked AS (
    SELECT l.product, loan_state = '91+' AS is_bad,
           (rank() OVER w + count(*) OVER w) / 2 AS midrank,
           count(*) FILTER (is_bad) OVER w / nullif(count(*) FILTER (is_bad) OVER p, 0) AS bad_share,
           count(*) FILTER (NOT is_bad) OVER w / nullif(count(*) FILTER (NOT is_bad) OVER p, 0) AS good_share
    FROM loan_snapshot l JOIN application_facts USING (application_id)
    WHERE due_count > 0 AND credit_score IS NOT NULL
    WINDOW p AS (PARTITION BY l.product), w AS (PARTITION BY l.product ORDER BY credit_score)
)
SELECT product, count(*) FILTER (NOT is_bad) AS good_count, count(*) FILTER (is_bad) AS bad_count,
       (sum(midrank) FILTER (NOT is_bad) - good_count * (good_count + 1) / 2) / nullif(good_count * bad_count, 0)
           AS auc,
       max(abs(bad_share - good_share)) AS ks
FROM ranked
GROUP BY product
