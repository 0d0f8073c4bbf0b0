WITH measured AS (FROM survey_responses),
{{measure_values}},
ranges AS (SELECT measure, min(level) AS lo, max(level) AS hi FROM measure_values GROUP BY measure),
binned AS (
    SELECT measure,
           CASE WHEN lo = hi THEN 0 ELSE least(29, floor((level - lo) * 30 / (hi - lo))) END AS bin
    FROM measure_values JOIN ranges USING (measure)
)
SELECT r.measure, CAST(bins.bin AS INTEGER) AS bin, lo, hi,
       (SELECT count(*) FROM binned b WHERE b.measure = r.measure AND b.bin = bins.bin) AS n_rows
FROM ranges r, range(30) bins(bin)
