SELECT department, gender, count(*) AS n_rows,
       avg(stress_level) FILTER (isfinite(stress_level)) AS avg_stress,
       avg(sleep_duration) FILTER (isfinite(sleep_duration)) AS avg_sleep,
       avg(study_hours) FILTER (isfinite(study_hours)) AS avg_study,
       max(received_at) AS last_received
FROM survey_responses GROUP BY department, gender
