-- The distinct rows of raw_profiles after its hand-typed columns are converted.
typed_profiles AS (
    SELECT DISTINCT * REPLACE (
               {{as_number(resting_pulse)}} AS resting_pulse,
               {{as_number(form_version)}} AS form_version,
               CAST({{as_timestamp(assessed_date)}} AS DATE) AS assessed_date
           ),
           CASE WHEN {{as_number(resting_pulse)}} IS NULL THEN resting_pulse END AS resting_pulse_text,
           CASE WHEN {{as_number(form_version)}} IS NULL THEN form_version END AS form_version_text,
           CASE WHEN {{as_timestamp(assessed_date)}} IS NULL THEN assessed_date END AS assessed_date_text
    FROM raw_profiles
)
