WITH {{responses}}, {{profiles}},
master AS (
    SELECT level AS stress_level, sleep AS sleep_duration, study AS study_hours, anxiety_score,
           sleep_quality, study_load, peer_pressure, social_support, money_worry,
           p.stress_level AS stress_level_right
    FROM responses r LEFT JOIN profiles p ON r.student_id = p.student_id
    UNION ALL BY NAME SELECT NULL AS stress_level
),
cells AS MATERIALIZED (
    FROM (SELECT row_number() OVER () AS row_no, CAST(COLUMNS(*) AS DOUBLE) FROM master)
         UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (row_no))))
),
pairs AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b,
           CASE WHEN b.value IS NOT NULL THEN a.value END AS x,
           CASE WHEN a.value IS NOT NULL THEN b.value END AS y
    FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.measure < b.measure
)
SELECT measure_a, measure_b, count(x) AS n_rows,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs GROUP BY measure_a, measure_b
