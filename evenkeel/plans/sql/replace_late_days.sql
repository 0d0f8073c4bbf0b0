WITH {{responses}},
days AS (
    SELECT CAST({{as_timestamp(survey_date)}} AS DATE) AS survey_day,
           count(*) AS n_rows,
           count(*) FILTER (received_at IS NULL OR received_at >= TIMESTAMP '2025-03-01')
               AS n_added,
           avg(level) AS avg_stress
    FROM responses GROUP BY 1
)
SELECT survey_day, n_rows, n_added,
       CASE n_added WHEN 0 THEN 'kept' WHEN n_rows THEN 'created' ELSE 'replaced' END AS action,
       avg_stress
FROM days
