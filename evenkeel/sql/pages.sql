master AS (
    SELECT kept.*, min(level) OVER per_view AS lo, max(level) OVER per_view AS hi
    FROM kept LEFT JOIN profiles USING (student_id)
    WINDOW per_view AS (PARTITION BY view_id)
),
pages AS (
    SELECT v.view_id, count(m.view_id) AS n_rows,
           avg(level) AS avg_stress, avg(sleep) AS avg_sleep, avg(study) AS avg_study,
           count(*) FILTER (stress_bucket = 'high') AS n_high,
           count(*) FILTER (stress_bucket = 'low') AS n_low,
           count(*) FILTER (stress_bucket = 'moderate') AS n_moderate,
           histogram(CASE WHEN lo = hi THEN 0
               ELSE CAST(least(29, floor((level - lo) * 30 / (hi - lo))) AS BIGINT) END)
               FILTER (level IS NOT NULL) AS bins
    FROM dashboard_views v LEFT JOIN master m ON v.view_id = m.view_id
    GROUP BY v.view_id
)
SELECT * EXCLUDE (bins),
       CASE WHEN avg_stress IS NULL THEN []
            ELSE list_transform(range(30), lambda bin: CAST(coalesce(bins[bin], 0) AS BIGINT)) END
                AS histogram
FROM pages
