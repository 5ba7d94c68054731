-- uses: installment_facts
WITH spells AS (
    SELECT product, coalesce(paid_at <= DATE '2026-01-15', false) AS is_cured,
           (CASE WHEN is_cured THEN paid_at ELSE DATE '2026-01-15' END - due_date)::INT AS days
    FROM installment_facts
    WHERE due_date < DATE '2026-01-15' AND (paid_at IS NULL OR paid_at > due_date)
),
steps AS (
    SELECT c.product, c.days AS days_overdue, count(*) AS at_risk_count,
           count(*) FILTER (is_cured AND s.days = c.days) AS cured_count
    FROM (SELECT DISTINCT product, days FROM spells WHERE is_cured) c
    JOIN spells s ON s.product IS NOT DISTINCT FROM c.product AND s.days >= c.days
    GROUP BY c.product, c.days
)
SELECT *, product(1 - cured_count / at_risk_count) OVER (PARTITION BY product ORDER BY days_overdue)
              AS still_open_share
FROM steps
