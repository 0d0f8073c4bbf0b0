WITH {{histories}},
high AS (
    SELECT *, step - row_number() OVER (PARTITION BY student_id ORDER BY step) AS island
    FROM (SELECT *, max(step) OVER (PARTITION BY student_id) AS last_step FROM histories)
    WHERE stress_bucket = 'high'
)
SELECT student_id,
       CAST(row_number() OVER (PARTITION BY student_id ORDER BY island) AS INTEGER) AS spell_no,
       min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS n_responses,
       max(level) AS peak_level, bool_or(step = last_step) AS ongoing
FROM high GROUP BY student_id, island HAVING count(*) >= 3
