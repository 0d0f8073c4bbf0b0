-- All columns but the run's time.
WITH {{curated_student}},
raw_profiles AS (FROM stress_profiles),
{{typed_profiles}}
SELECT s.*, p.* EXCLUDE (student_id) RENAME (age AS age_right, stress_level AS stress_level_right)
FROM curated_student s LEFT JOIN typed_profiles p ON s.student_id = p.student_id
