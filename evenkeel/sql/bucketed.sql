{{responses}},
cuts AS (
    SELECT {{cuts_of_ranked}}
    FROM (SELECT level, count(*) OVER (ORDER BY level) AS rank, count(*) OVER () AS size
          FROM responses WHERE level IS NOT NULL)
),
bucketed AS (SELECT responses.*, {{bucket}} AS stress_bucket FROM responses, cuts)
