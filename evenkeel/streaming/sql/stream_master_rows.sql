WITH {{responses}}, {{profiles}},
cuts AS (
    SELECT {{cuts_of_ranked}}
    FROM (SELECT level, count(*) OVER (ORDER BY level) AS rank, count(*) OVER () AS size
          FROM responses WHERE level IS NOT NULL AND received_at < TIMESTAMP '2025-01-01')
),
arrivals AS (SELECT *, CASE WHEN isfinite(stress_level) THEN stress_level END AS level
FROM survey_responses, cuts)
SELECT record_id, a.student_id, received_at, a.stress_level, {{bucket}} AS stress_bucket,
       assessed_date, anxiety_score, p.stress_level AS stress_level_right
FROM arrivals a LEFT JOIN profiles p ON a.student_id = p.student_id
