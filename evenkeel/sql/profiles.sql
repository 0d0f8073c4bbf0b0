profiles AS (SELECT DISTINCT * FROM stress_profiles)
