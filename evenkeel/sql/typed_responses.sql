-- The distinct rows of raw_responses after its hand-typed columns are converted.
typed_responses AS (
    SELECT DISTINCT * REPLACE (
               {{as_number(gpa)}} AS gpa,
               {{as_number(screen_time)}} AS screen_time,
               CAST({{as_timestamp(survey_date)}} AS DATE) AS survey_date,
               {{as_timestamp(submit_time)}} AS submit_time
           ),
           CASE WHEN {{as_number(gpa)}} IS NULL THEN gpa END AS gpa_text,
           CASE WHEN {{as_number(screen_time)}} IS NULL THEN screen_time END AS screen_time_text,
           CASE WHEN {{as_timestamp(survey_date)}} IS NULL THEN survey_date END AS survey_date_text,
           CASE WHEN {{as_timestamp(submit_time)}} IS NULL THEN submit_time END AS submit_time_text
    FROM raw_responses
)
