WITH {{candidates}},
files AS (
    SELECT *, first_value(file_id)
           OVER (PARTITION BY content ORDER BY modified_at, file_id) AS earliest
    FROM candidates
)
SELECT file_id, drop_id,
       CASE WHEN content = '' THEN 'empty' WHEN earliest = file_id THEN 'ingested'
           ELSE 'duplicate' END AS status,
       CASE WHEN content <> '' THEN earliest END AS original_file_id, sha256(content) AS sha256
FROM files
