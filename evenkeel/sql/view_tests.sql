-- Every bucketed response against every view, with the outcome of each of the view's lists.
tested AS (
    SELECT view_id, b.*,
           coalesce(len(genders), 0) = 0
               OR coalesce(list_contains(genders, gender), false) AS gender_ok,
           coalesce(len(departments), 0) = 0
               OR coalesce(list_contains(departments, department), false) AS department_ok,
           coalesce(len(classes), 0) = 0
               OR coalesce(list_contains(classes, class), false) AS class_ok,
           coalesce(len(years), 0) = 0 OR coalesce(list_contains(years, year), false) AS year_ok,
           coalesce(len(courses), 0) = 0
               OR coalesce(list_contains(courses, course), false) AS course_ok,
           coalesce(len(buckets), 0) = 0
               OR coalesce(list_contains(buckets, stress_bucket), false) AS bucket_ok
    FROM bucketed b, dashboard_views
),
kept AS (
    SELECT * FROM tested
    WHERE gender_ok AND department_ok AND class_ok AND year_ok AND course_ok AND bucket_ok
)
