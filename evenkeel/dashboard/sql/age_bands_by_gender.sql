WITH {{responses}},
banded AS (SELECT *, CAST(floor(age / 5) AS BIGINT) * 5 AS age_band FROM responses)
SELECT age_band, gender, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY age_band) AS share, avg(level) AS avg_stress
FROM banded GROUP BY age_band, gender
