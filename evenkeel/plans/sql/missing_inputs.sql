WITH {{candidates}}
SELECT drop_id, required_name,
       coalesce((SELECT list(file_path ORDER BY file_path) FROM candidates c
                 WHERE c.drop_id = d.drop_id), []) AS found
FROM (SELECT DISTINCT drop_id FROM drop_files) d,
     (VALUES ('stress_dataset.csv'), ('stressleveldataset.csv')) required(required_name)
WHERE NOT EXISTS (FROM candidates c WHERE c.drop_id = d.drop_id AND standard_name = required_name)
