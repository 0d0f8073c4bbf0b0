WITH {{bucketed}}, {{profiles}}
SELECT social_support, stress_bucket, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY social_support) AS share,
       avg(level) AS avg_stress, avg(sleep) AS avg_sleep
FROM bucketed LEFT JOIN profiles USING (student_id)
WHERE year IN (1, 2)
GROUP BY social_support, stress_bucket
