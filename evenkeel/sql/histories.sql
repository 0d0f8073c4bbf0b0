{{bucketed}},
histories AS (
    SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY received_at, level) AS step
    FROM bucketed
    WHERE student_id IS NOT NULL AND received_at IS NOT NULL AND level IS NOT NULL
)
