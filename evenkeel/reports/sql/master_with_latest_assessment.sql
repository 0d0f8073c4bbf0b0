WITH responses AS (
    SELECT *, row_number() OVER () AS row_no FROM (SELECT DISTINCT * FROM survey_responses)
),
dated AS (
    SELECT student_id, stress_level AS assessed_level, anxiety_score,
           CAST({{as_timestamp(assessed_date)}} AS DATE) AS day
    FROM stress_profiles
)
SELECT record_id, r.student_id, received_at, stress_level, day AS assessed_date, assessed_level,
       anxiety_score
FROM responses r LEFT JOIN dated d
     ON r.student_id = d.student_id AND day <= CAST(received_at AS DATE)
QUALIFY row_number() OVER (
    PARTITION BY row_no
    ORDER BY day DESC, assessed_level DESC NULLS LAST, anxiety_score DESC NULLS LAST
) = 1
