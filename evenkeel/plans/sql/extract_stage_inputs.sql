WITH {{candidates}},
chosen AS (
    SELECT *, CASE WHEN lower(file_path) = standard_name THEN 'exact' ELSE 'loose' END AS matched
    FROM candidates
    WHERE standard_name IN ('stress_dataset.csv', 'stressleveldataset.csv')
    QUALIFY row_number() OVER (PARTITION BY drop_id, standard_name ORDER BY matched, file_path) = 1
)
SELECT drop_id, standard_name AS staged_name, file_id, matched,
       strlen(content) AS size_bytes, sha256(content) AS sha256
FROM chosen
QUALIFY count(*) OVER (PARTITION BY drop_id) = 2
