SELECT CAST(received_at AS DATE) AS day, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_kept,
       n_rows - n_kept AS n_removed, count(*) FILTER (copies > 1) AS n_repeated,
       max(copies) AS max_copies
FROM (SELECT *, count(*) AS copies FROM survey_responses GROUP BY ALL)
GROUP BY 1
