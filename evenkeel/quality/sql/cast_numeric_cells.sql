WITH cells AS (
    SELECT 'gpa' AS column_name, gpa AS cell FROM survey_responses
    UNION ALL SELECT 'screen_time', screen_time FROM survey_responses
    UNION ALL SELECT 'resting_pulse', resting_pulse FROM stress_profiles
    UNION ALL SELECT 'form_version', form_version FROM stress_profiles
)
SELECT column_name, cell, {{as_number(cell)}} AS value,
       count(*) AS n_rows
FROM cells WHERE cell IS NOT NULL GROUP BY column_name, cell
