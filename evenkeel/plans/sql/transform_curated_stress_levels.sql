-- All columns but the run's time.
WITH raw_profiles AS (FROM stress_profiles),
{{typed_profiles}}
FROM typed_profiles
