SELECT record_id, received_at, stress_level, sleep_duration, study_hours, student_id, course
FROM survey_responses
WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY record_id
    ORDER BY received_at DESC NULLS LAST, stress_level DESC NULLS LAST,
             sleep_duration DESC NULLS LAST, study_hours DESC NULLS LAST,
             student_id DESC NULLS LAST, course DESC NULLS LAST
) = 1
