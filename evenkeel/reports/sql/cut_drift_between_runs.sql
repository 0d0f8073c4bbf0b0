WITH {{responses}},
received AS (
    SELECT CAST(date_trunc('month', received_at) AS DATE) AS arrival, level
    FROM responses WHERE received_at IS NOT NULL AND level IS NOT NULL
),
seen AS (
    SELECT month, arrival, level, count(*) OVER (PARTITION BY month ORDER BY level) AS rank,
           count(*) OVER (PARTITION BY month) AS size
    FROM (SELECT DISTINCT arrival AS month FROM received) JOIN received ON arrival <= month
),
runs AS (
    SELECT *, lag(cut_low) OVER (ORDER BY month) AS old_low,
           lag(cut_high) OVER (ORDER BY month) AS old_high
    FROM (SELECT month, {{cuts_of_ranked}}
          FROM seen GROUP BY month)
),
moves AS (
    SELECT *, CAST(level > cut_low AS INTEGER) + CAST(level > cut_high AS INTEGER)
              - CAST(level > old_low AS INTEGER) - CAST(level > old_high AS INTEGER) AS moved
    FROM seen JOIN runs USING (month)
)
SELECT month, count(*) AS n_values, cut_low, cut_high,
       count(*) FILTER (arrival < month AND moved > 0) AS n_moved_up,
       count(*) FILTER (arrival < month AND moved < 0) AS n_moved_down
FROM moves GROUP BY month, cut_low, cut_high
