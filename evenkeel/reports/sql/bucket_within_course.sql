WITH {{responses}},
cuts AS (
    SELECT course, {{cuts_of_ranked}}
    FROM (SELECT course, level, count(*) OVER (PARTITION BY course ORDER BY level) AS rank,
                 count(*) OVER (PARTITION BY course) AS size
          FROM responses WHERE level IS NOT NULL)
    GROUP BY course
)
SELECT record_id, student_id, r.course, stress_level, cut_low, cut_high, {{bucket}} AS stress_bucket
FROM responses r LEFT JOIN cuts c ON r.course IS NOT DISTINCT FROM c.course
