-- uses: application_facts
SELECT channel, count(*) AS application_count, count(*) FILTER (is_approved) AS approved_count,
       approved_count / application_count AS approval_rate, avg(expected) AS expected_rate,
       expected_rate / nullif(min(overall), 0) AS mix_factor,
       approval_rate / nullif(expected_rate, 0) AS decision_factor
FROM (
    SELECT *, avg(is_approved::INT) OVER (PARTITION BY product, credit_score // 50) AS expected,
           avg(is_approved::INT) OVER () AS overall
    FROM application_facts
)
GROUP BY channel
