-- All columns but the time at which a row was taken in.
WITH raw_responses AS (FROM survey_responses),
{{typed_responses}}
FROM typed_responses
