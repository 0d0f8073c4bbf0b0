WITH cells AS (
    SELECT 'screen_time' AS column_name, screen_time AS cell FROM survey_responses
    UNION ALL SELECT 'survey_date', survey_date FROM survey_responses
    UNION ALL SELECT 'submit_time', submit_time FROM survey_responses
    UNION ALL SELECT 'assessed_date', assessed_date FROM stress_profiles
)
SELECT column_name, cell, {{as_timestamp(cell)}} AS as_timestamp,
       CAST(as_timestamp AS DATE) AS as_date, count(*) AS n_rows
FROM cells WHERE cell IS NOT NULL GROUP BY column_name, cell
