-- A row of nulls that does not count is added to each table, so that an empty one has columns too.
WITH cells AS (
    SELECT 'survey_responses' AS table_name, counts, column_name, cell
    FROM (SELECT CAST(COLUMNS(* EXCLUDE (counts)) AS VARCHAR), counts
          FROM (SELECT *, true AS counts FROM survey_responses
                UNION ALL BY NAME SELECT false AS counts))
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (counts))))
    UNION ALL
    SELECT 'stress_profiles', counts, column_name, cell
    FROM (SELECT CAST(COLUMNS(* EXCLUDE (counts)) AS VARCHAR), counts
          FROM (SELECT *, true AS counts FROM stress_profiles
                UNION ALL BY NAME SELECT false AS counts))
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (counts))))
),
types AS (
    SELECT 'survey_responses' AS table_name, column_name, column_type
    FROM (DESCRIBE survey_responses)
    UNION ALL SELECT 'stress_profiles', column_name, column_type FROM (DESCRIBE stress_profiles)
),
judged AS (
    SELECT *, CASE WHEN column_type IN ('INTEGER', 'DOUBLE')
           THEN TRY_CAST(cell AS DOUBLE) END AS number,
           cell = '' OR coalesce(NOT isfinite(number), false) AS unusable
    FROM cells JOIN types USING (table_name, column_name)
)
SELECT table_name, column_name, count(*) FILTER (counts) AS n_rows,
       count(*) FILTER (counts AND cell IS NULL) AS n_null,
       count(*) FILTER (unusable) AS n_unusable,
       count(DISTINCT number) FILTER (NOT unusable)
           + count(DISTINCT cell) FILTER (NOT unusable AND number IS NULL) AS n_distinct,
       min(number) FILTER (NOT unusable) AS min_value,
       max(number) FILTER (NOT unusable) AS max_value
FROM judged GROUP BY table_name, column_name
