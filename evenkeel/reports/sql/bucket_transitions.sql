WITH {{histories}}
SELECT a.stress_bucket AS from_bucket, b.stress_bucket AS to_bucket, count(*) AS n_moves,
       count(DISTINCT a.student_id) AS n_students,
       count(*) / sum(count(*)) OVER (PARTITION BY a.stress_bucket) AS share
FROM histories a JOIN histories b ON a.student_id = b.student_id AND b.step = a.step + 1
GROUP BY a.stress_bucket, b.stress_bucket
