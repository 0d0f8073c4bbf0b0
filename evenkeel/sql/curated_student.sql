raw_responses AS (FROM survey_responses),
{{typed_responses}},
levels AS (
    SELECT *, CASE WHEN isfinite(stress_level) THEN stress_level END AS level FROM typed_responses
),
cuts AS (
    SELECT {{cuts_of_ranked}}
    FROM (SELECT level, count(*) OVER (ORDER BY level) AS rank, count(*) OVER () AS size
          FROM levels WHERE level IS NOT NULL)
),
curated_student AS (SELECT levels.* EXCLUDE (level), {{bucket}} AS stress_bucket FROM levels, cuts)
