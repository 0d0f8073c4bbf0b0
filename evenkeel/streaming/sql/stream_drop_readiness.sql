WITH {{candidates}},
drops AS (
    SELECT f.drop_id, count(*) AS n_files,
           min(f.modified_at) FILTER (standard_name = 'stress_dataset.csv') AS primary_at,
           min(f.modified_at) FILTER (standard_name = 'stressleveldataset.csv') AS secondary_at
    FROM drop_files f LEFT JOIN candidates USING (file_id) GROUP BY f.drop_id
)
SELECT drop_id,
       CASE WHEN primary_at IS NULL OR secondary_at IS NULL THEN 'waiting'
           ELSE 'ready' END AS status,
       n_files, primary_at, secondary_at,
       CASE WHEN status = 'ready' THEN greatest(primary_at, secondary_at) END AS ready_at
FROM drops
