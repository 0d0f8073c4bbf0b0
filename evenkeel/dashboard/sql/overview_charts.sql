WITH {{responses}}
SELECT 'stress_level' AS chart, level AS stress_level, CAST(NULL AS INTEGER) AS age,
       CAST(NULL AS VARCHAR) AS gender, count(*) AS n_rows
FROM responses GROUP BY level
UNION ALL SELECT 'age', NULL, age, NULL, count(*) FROM responses GROUP BY age
UNION ALL SELECT 'gender', NULL, NULL, gender, count(*) FROM responses GROUP BY gender
