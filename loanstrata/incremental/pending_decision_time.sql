WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY updated_at, update_id) AS place
    FROM (SELECT DISTINCT * FROM application_updates)
),
openings AS (
    FROM ordered WHERE status = 'PENDING' QUALIFY place = min(place) OVER (PARTITION BY application_id)
),
waits AS (
    SELECT o.channel, d.status, (epoch_us(d.updated_at) - epoch_us(o.updated_at)) / 3600e6 AS hours
    FROM openings o
    ASOF LEFT JOIN (FROM ordered WHERE status IN ('APPROVED', 'REJECTED')) d
        ON d.application_id = o.application_id AND o.place < d.place
)
SELECT channel, count(*) AS opened_count, count(status) AS decided_count,
       count(*) FILTER (status = 'APPROVED') AS approved_count,
       avg(hours) AS mean_wait_hours, max(hours) AS max_wait_hours
FROM waits
GROUP BY channel
