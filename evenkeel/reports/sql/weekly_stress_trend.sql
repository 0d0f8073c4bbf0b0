WITH {{bucketed}},
dated AS (
    SELECT *, {{as_timestamp(survey_date)}} AS answered
    FROM bucketed
),
weeks AS (
    SELECT department, CAST(date_trunc('week', answered) AS DATE) AS week, count(*) AS n_values,
           avg(level) AS avg_stress,
           count(*) FILTER (stress_bucket = 'high') / count(*) AS high_share
    FROM dated WHERE answered IS NOT NULL AND level IS NOT NULL GROUP BY 1, 2
)
SELECT w.*, earlier.avg_stress AS previous_avg_stress
FROM weeks w LEFT JOIN weeks earlier
     ON w.department IS NOT DISTINCT FROM earlier.department AND earlier.week = w.week - 7
