-- The top-level CSV files, with the name that each has once its stem is normalised.
candidates AS (
    SELECT *,
           translate(lower({{trimmed(stem)}}), ' -.()', '___') || '.csv' AS standard_name
    FROM (SELECT *, file_path[:-5] AS stem FROM drop_files)
    WHERE NOT contains(file_path, '/') AND ends_with(file_path, '.csv')
)
