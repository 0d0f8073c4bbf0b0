WITH {{bucketed}},
rated AS (SELECT student_id, stress_level AS level FROM (SELECT DISTINCT * FROM stress_profiles)),
rated_cuts AS (
    SELECT {{cuts_of_ranked}}
    FROM (SELECT level, count(*) OVER (ORDER BY level) AS rank, count(*) OVER () AS size
          FROM rated WHERE level IS NOT NULL)
),
assessed AS (SELECT student_id, {{bucket}} AS assessed_bucket FROM rated, rated_cuts)
SELECT stress_bucket AS own_bucket, assessed_bucket, count(*) AS n_pairs,
       count(DISTINCT student_id) AS n_students
FROM bucketed JOIN assessed USING (student_id)
GROUP BY 1, 2
