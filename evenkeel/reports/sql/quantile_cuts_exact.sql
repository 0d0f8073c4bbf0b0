WITH measured AS (SELECT DISTINCT * FROM survey_responses),
{{measure_values}},
cuts AS (
    SELECT measure, {{cuts_of_ranked}}
    FROM (SELECT *, count(*) OVER (PARTITION BY measure ORDER BY level) AS rank,
                 count(*) OVER (PARTITION BY measure) AS size
          FROM measure_values)
    GROUP BY measure
)
SELECT measure, count(level) AS n_values, cut_low, cut_high,
       count(*) FILTER (level <= cut_low) AS n_low,
       count(*) FILTER (level > cut_low AND level <= cut_high) AS n_moderate,
       count(*) FILTER (level > cut_high) AS n_high
FROM (VALUES ('stress_level'), ('sleep_duration'), ('study_hours'), ('fill_seconds'))
     AS measures(measure)
     LEFT JOIN cuts USING (measure) LEFT JOIN measure_values USING (measure)
GROUP BY measure, cut_low, cut_high
