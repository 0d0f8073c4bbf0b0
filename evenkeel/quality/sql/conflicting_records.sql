SELECT record_id, count(*) AS n_versions,
       list_filter([
           CASE WHEN count(DISTINCT [age]) > 1 THEN 'age' END,
           CASE WHEN count(DISTINCT [class]) > 1 THEN 'class' END,
           CASE WHEN count(DISTINCT [course]) > 1 THEN 'course' END,
           CASE WHEN count(DISTINCT [department]) > 1 THEN 'department' END,
           CASE WHEN count(DISTINCT [fill_seconds]) > 1 THEN 'fill_seconds' END,
           CASE WHEN count(DISTINCT [gender]) > 1 THEN 'gender' END,
           CASE WHEN count(DISTINCT [gpa]) > 1 THEN 'gpa' END,
           CASE WHEN count(DISTINCT [received_at]) > 1 THEN 'received_at' END,
           CASE WHEN count(DISTINCT [remarks]) > 1 THEN 'remarks' END,
           CASE WHEN count(DISTINCT [screen_time]) > 1 THEN 'screen_time' END,
           CASE WHEN count(DISTINCT [sleep_duration]) > 1 THEN 'sleep_duration' END,
           CASE WHEN count(DISTINCT [stress_level]) > 1 THEN 'stress_level' END,
           CASE WHEN count(DISTINCT [student_id]) > 1 THEN 'student_id' END,
           CASE WHEN count(DISTINCT [study_hours]) > 1 THEN 'study_hours' END,
           CASE WHEN count(DISTINCT [submit_time]) > 1 THEN 'submit_time' END,
           CASE WHEN count(DISTINCT [survey_date]) > 1 THEN 'survey_date' END,
           CASE WHEN count(DISTINCT [user_id]) > 1 THEN 'user_id' END,
           CASE WHEN count(DISTINCT [year]) > 1 THEN 'year' END
       ], lambda name: name IS NOT NULL) AS differing,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM (SELECT DISTINCT * FROM survey_responses)
WHERE record_id IS NOT NULL
GROUP BY record_id HAVING count(*) > 1
