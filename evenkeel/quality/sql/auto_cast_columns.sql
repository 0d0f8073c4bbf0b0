WITH cells AS (
    SELECT 'survey_responses' AS table_name, column_name, cell
    FROM (FROM survey_responses UNION ALL BY NAME SELECT NULL AS gender)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
             gender, department, class, course, gpa, screen_time, survey_date, submit_time,
             remarks))
    UNION ALL
    SELECT 'stress_profiles', column_name, cell
    FROM (FROM stress_profiles UNION ALL BY NAME SELECT NULL AS form_version)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (resting_pulse, form_version,
             assessed_date))
),
parsed AS (
    SELECT *, CASE WHEN regexp_matches(column_name, 'date|time') THEN
                  {{as_timestamp(cell)}}
              END AS moment
    FROM cells
)
SELECT table_name, column_name, count(cell) AS n_values,
       count({{as_number(cell)}}) AS n_numeric,
       count(moment) AS n_temporal,
       CASE WHEN n_values = 0 THEN 'string'
            WHEN n_numeric = n_values THEN 'double'
            WHEN n_temporal < n_values THEN 'string'
            WHEN bool_and(CAST(moment AS TIME) = TIME '00:00:00') THEN 'date'
            ELSE 'timestamp' END AS target_type
FROM parsed GROUP BY table_name, column_name
