WITH readings AS (
    SELECT DISTINCT student_id, received_at, stress_level FROM survey_responses
    WHERE student_id IS NOT NULL AND received_at IS NOT NULL AND isfinite(stress_level)
)
SELECT student_id, received_at AS latest_at, stress_level AS latest_level,
       lead(received_at) OVER backwards AS previous_at,
       lead(stress_level) OVER backwards AS previous_level,
       max(stress_level) OVER (PARTITION BY student_id) AS peak_level
FROM readings
WINDOW backwards AS (PARTITION BY student_id ORDER BY received_at DESC, stress_level DESC)
QUALIFY row_number() OVER backwards = 1
