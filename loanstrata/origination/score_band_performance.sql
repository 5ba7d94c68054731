-- uses: installment_facts
WITH bands AS (
    SELECT credit_score // 50 * 50 AS score_band, count(DISTINCT application_id) AS application_count,
           count(DISTINCT application_id) FILTER (is_approved) AS approved_count,
           count(*) FILTER (is_due) AS due_count, count(*) FILTER (is_delinquent) AS delinquent_count
    FROM application_facts LEFT JOIN installment_facts USING (application_id)
    GROUP BY score_band
)
SELECT *, round(10000 * approved_count / application_count) / 10000 AS approval_rate,
       round(10000 * delinquent_count / nullif(due_count, 0)) / 10000 AS delinquency_rate,
       (SELECT round(10000 * sum(h.delinquent_count) / nullif(sum(h.due_count), 0)) / 10000
        FROM bands h WHERE h.score_band >= b.score_band) AS delinquency_rate_from_band
FROM bands b
