-- The distinct responses, with each measure also as a value that is null unless it is finite.
responses AS (
    SELECT *,
           CASE WHEN isfinite(stress_level) THEN stress_level END AS level,
           CASE WHEN isfinite(sleep_duration) THEN sleep_duration END AS sleep,
           CASE WHEN isfinite(study_hours) THEN study_hours END AS study
    FROM (SELECT DISTINCT * FROM survey_responses)
)
