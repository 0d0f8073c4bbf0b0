WITH {{bucketed}},
courses AS (SELECT DISTINCT student_id, course FROM bucketed),
years AS (SELECT DISTINCT student_id, year FROM bucketed),
chosen AS (
    SELECT * FROM courses JOIN years USING (student_id)
    WHERE course IS NOT NULL AND year IS NOT NULL
)
SELECT chosen.student_id, count(peer.course) AS n_rows,
       avg(level) AS avg_stress, avg(sleep) AS avg_sleep, avg(study) AS avg_study,
       count(*) FILTER (stress_bucket = 'high') AS n_high,
       count(*) FILTER (stress_bucket = 'low') AS n_low,
       count(*) FILTER (stress_bucket = 'moderate') AS n_moderate
FROM chosen LEFT JOIN bucketed peer USING (course, year)
GROUP BY chosen.student_id
