WITH {{bucketed}}, {{profiles}},
kept AS (
    SELECT view_id, b.*
    FROM bucketed b, dashboard_views
    WHERE (coalesce(len(years), 0) = 0 OR list_contains(years, year))
      AND (coalesce(len(buckets), 0) = 0 OR list_contains(buckets, stress_bucket))
      AND (coalesce(len(genders), 0) = 0 OR list_contains(
           list_transform(genders, lambda chosen: {{category(chosen)}}), {{category(gender)}}))
      AND (coalesce(len(departments), 0) = 0 OR list_contains(
           list_transform(departments, lambda chosen: {{category(chosen)}}), {{category(department)}}))
      AND (coalesce(len(classes), 0) = 0 OR list_contains(
           list_transform(classes, lambda chosen: {{category(chosen)}}), {{category(class)}}))
      AND (coalesce(len(courses), 0) = 0 OR list_contains(
           list_transform(courses, lambda chosen: {{category(chosen)}}), {{category(course)}}))
),
{{pages}}
