WITH {{responses}}, {{profiles}},
repeated AS (
    SELECT student_id, count(*) AS n_profiles,
           (SELECT count(*) FROM responses r WHERE r.student_id = p.student_id) AS n_responses,
           (SELECT count(*) FROM responses r JOIN profiles USING (student_id)
            WHERE r.student_id = p.student_id) AS master_rows
    FROM profiles p WHERE student_id IS NOT NULL
    GROUP BY student_id HAVING count(*) > 1
)
SELECT *, master_rows - n_responses AS extra_rows FROM repeated
