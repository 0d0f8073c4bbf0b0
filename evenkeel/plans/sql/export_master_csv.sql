WITH {{responses}}, {{profiles}}
SELECT record_id, r.student_id, nullif(gender, '') AS gender, nullif(department, '') AS department,
       nullif(class, '') AS class, year, nullif(course, '') AS course, level AS stress_level,
       sleep AS sleep_duration, study AS study_hours, nullif(remarks, '') AS remarks,
       anxiety_score, p.stress_level AS stress_level_right
FROM responses r LEFT JOIN profiles p ON r.student_id = p.student_id
