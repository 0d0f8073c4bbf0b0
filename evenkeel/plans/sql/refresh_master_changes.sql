WITH responses AS (SELECT DISTINCT * FROM survey_responses),
{{profiles}},
partners AS (SELECT * RENAME (age AS age_right, stress_level AS stress_level_right) FROM profiles),
rebuilt AS (SELECT * FROM responses LEFT JOIN partners USING (student_id)),
first_build AS (
    SELECT *
    FROM (FROM responses WHERE received_at < TIMESTAMP '2025-02-01')
         LEFT JOIN (FROM partners WHERE assessed_date < '2025-02-01') USING (student_id)
)
SELECT change, record_id, student_id, received_at, stress_level, assessed_date, anxiety_score,
       stress_level_right
FROM (
    SELECT 'added' AS change, * FROM (FROM rebuilt EXCEPT ALL FROM first_build)
    UNION ALL
    SELECT 'removed', * FROM (FROM first_build EXCEPT ALL FROM rebuilt)
)
