-- Each finite value of the continuous measures in the rows of measured.
measure_values AS (
    SELECT measure, level
    FROM (SELECT stress_level, sleep_duration, study_hours, fill_seconds FROM measured)
         UNPIVOT (level FOR measure IN (stress_level, sleep_duration, study_hours, fill_seconds))
    WHERE isfinite(level)
)
