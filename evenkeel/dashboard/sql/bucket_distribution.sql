WITH {{bucketed}}
SELECT stress_bucket, count(*) AS n_rows
FROM bucketed WHERE stress_bucket IS NOT NULL
GROUP BY stress_bucket ORDER BY stress_bucket
