WITH {{bucketed}},
{{view_tests}}
SELECT view_id,
       CAST(row_number() OVER (
           PARTITION BY view_id
           ORDER BY record_id NULLS LAST, received_at NULLS LAST, student_id NULLS LAST,
                    stress_level NULLS LAST
       ) AS INTEGER) AS position,
       record_id, received_at, student_id, stress_level, stress_bucket
FROM kept QUALIFY position <= 200
