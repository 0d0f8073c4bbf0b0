WITH {{candidates}}
SELECT drop_id, lower(file_path) AS file_key, count(*) OVER same_key AS n_files,
       file_id, modified_at, strlen(content) AS size_bytes
FROM candidates
WINDOW same_key AS (PARTITION BY drop_id, lower(file_path))
QUALIFY file_path = min(file_path) OVER same_key
