WITH {{profiles}}
SELECT r.*, p.* EXCLUDE (student_id) RENAME (age AS age_right, stress_level AS stress_level_right)
FROM (SELECT DISTINCT * FROM survey_responses) r LEFT JOIN profiles p ON r.student_id = p.student_id
