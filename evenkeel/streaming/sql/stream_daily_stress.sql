WITH {{responses}},
timed AS (
    SELECT *, {{as_timestamp(submit_time)}} AS submitted
    FROM responses
)
SELECT CAST(submitted AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (received_at > submitted + INTERVAL 24 HOUR) AS n_late,
       avg(level) AS avg_stress
FROM timed WHERE submitted IS NOT NULL GROUP BY 1
