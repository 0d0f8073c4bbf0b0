WITH {{bucketed}}
SELECT CAST(grouping(gender, department, class, year, course, stress_bucket) AS INTEGER)
       AS rolled_up,
       gender, department, class, year, course, stress_bucket, count(*) AS n_rows,
       avg(level) AS avg_stress, avg(sleep) AS avg_sleep, avg(study) AS avg_study
FROM bucketed
GROUP BY CUBE (gender, department, class, year, course, stress_bucket)
HAVING count(*) > 0
