CASE WHEN regexp_full_match($1, '-?[0-9]+(\.[0-9]+)?') THEN CAST($1 AS DOUBLE) END
