-- Forms every pair, which is affordable only on small tables.
WITH {{responses}}, {{profiles}},
pairs AS (
    SELECT level, count(*) AS master_rows, avg(sleep) AS avg_sleep,
           avg(anxiety_score) AS avg_anxiety
    FROM responses r LEFT JOIN profiles p ON level = p.stress_level GROUP BY level
)
SELECT level AS stress_level,
       (SELECT count(*) FROM responses r WHERE r.level IS NOT DISTINCT FROM pairs.level)
           AS n_responses,
       (SELECT count(*) FROM profiles p WHERE p.stress_level = pairs.level) AS n_profiles,
       master_rows, avg_sleep, avg_anxiety
FROM pairs
