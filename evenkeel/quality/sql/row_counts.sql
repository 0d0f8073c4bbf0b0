SELECT *, n_rows > 0 AS has_rows
FROM (
    SELECT 'survey_responses' AS table_name, count(*) AS n_rows FROM survey_responses
    UNION ALL SELECT 'stress_profiles', count(*) FROM stress_profiles
    UNION ALL SELECT 'drop_files', count(*) FROM drop_files
    UNION ALL SELECT 'dashboard_sessions', count(*) FROM dashboard_sessions
    UNION ALL SELECT 'dashboard_views', count(*) FROM dashboard_views
)
