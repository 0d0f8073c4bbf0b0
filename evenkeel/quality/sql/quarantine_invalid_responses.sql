WITH {{responses}}
SELECT record_id, student_id, received_at,
       list_filter([
           CASE WHEN gpa IS NOT NULL AND {{as_number(gpa)}} IS NULL THEN 'gpa' END,
           CASE WHEN screen_time IS NOT NULL AND {{as_number(screen_time)}} IS NULL
               THEN 'screen_time' END,
           CASE WHEN level IS NULL THEN 'stress_level' END,
           CASE WHEN student_id IS NULL THEN 'student_id' END,
           CASE WHEN submit_time IS NOT NULL AND {{as_timestamp(submit_time)}} IS NULL
                THEN 'submit_time' END,
           CASE WHEN survey_date IS NOT NULL AND {{as_timestamp(survey_date)}} IS NULL
                THEN 'survey_date' END
       ], lambda name: name IS NOT NULL) AS failed_columns
FROM responses
WHERE len(failed_columns) > 0
