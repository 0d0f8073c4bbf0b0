WITH counted AS (
    SELECT facet, value, count(*) AS n_rows,
           lower(nfc_normalize({{trimmed(value)}})) AS folded
    FROM (SELECT gender, department, class, course FROM survey_responses)
         UNPIVOT (value FOR facet IN (gender, department, class, course))
    GROUP BY facet, value
)
SELECT facet, value,
       CASE WHEN folded <> '' THEN first_value(value)
           OVER (PARTITION BY facet, folded ORDER BY n_rows DESC, value) END AS canonical,
       n_rows
FROM counted
