WITH {{bucketed}},
{{view_tests}},
options AS (
    SELECT view_id, 'gender' AS facet, gender AS option, 0 AS number FROM tested
    UNION SELECT view_id, 'department', department, 0 FROM tested WHERE gender_ok
    UNION SELECT view_id, 'class', class, 0 FROM tested WHERE gender_ok AND department_ok
    UNION SELECT view_id, 'year', CAST(year AS VARCHAR), year FROM tested
          WHERE gender_ok AND department_ok AND class_ok
    UNION SELECT view_id, 'course', course, 0 FROM tested
          WHERE gender_ok AND department_ok AND class_ok AND year_ok
    UNION SELECT view_id, 'stress_bucket', stress_bucket, 0 FROM tested
          WHERE gender_ok AND department_ok AND class_ok AND year_ok AND course_ok
)
SELECT view_id, facet, option,
       CAST(row_number() OVER (PARTITION BY view_id, facet ORDER BY number, option) AS INTEGER)
           AS position
FROM options WHERE option <> ''
