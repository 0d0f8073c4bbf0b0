-- All columns but the run's time.
WITH {{curated_student}}
FROM curated_student
