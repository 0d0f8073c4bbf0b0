WITH {{responses}},
courses AS (
    SELECT department, course, count(*) AS n_values, avg(level) AS avg_stress
    FROM responses WHERE level IS NOT NULL AND department <> '' AND course <> ''
    GROUP BY department, course HAVING count(*) >= 10
)
SELECT department,
       CAST(row_number() OVER (
           PARTITION BY department ORDER BY round(avg_stress, 6) DESC, course
       ) AS INTEGER) AS place,
       course, n_values, avg_stress
FROM courses QUALIFY place <= 3
