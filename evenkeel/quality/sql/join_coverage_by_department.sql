WITH {{responses}},
marked AS (
    SELECT *, EXISTS (FROM stress_profiles p WHERE p.student_id = r.student_id) AS matched
    FROM responses r
)
SELECT department, count(*) AS n_rows, count(*) FILTER (student_id IS NULL) AS n_no_key,
       count(*) FILTER (matched) AS n_matched,
       count(student_id) FILTER (NOT matched) AS n_unmatched,
       n_matched / n_rows AS match_rate,
       count(DISTINCT student_id) FILTER (NOT matched) AS n_unmatched_students
FROM marked GROUP BY department
