WITH cells AS (
    SELECT measure, value
    FROM (SELECT CAST(COLUMNS(['age', 'year', 'stress_level', 'sleep_duration', 'study_hours',
        'fill_seconds']) AS DOUBLE)
          FROM (FROM survey_responses UNION ALL BY NAME SELECT NULL AS age))
         UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(*)))
)
SELECT measure, count(*) - 1 AS n_rows, format('{:,}', n_rows) AS rows_text,
       count(*) FILTER (isfinite(value)) AS n_values, avg(value) FILTER (isfinite(value)) AS mean,
       printf('%.2f', mean) AS mean_text
FROM cells GROUP BY measure
