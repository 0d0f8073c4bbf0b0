CASE WHEN NOT starts_with($1, '0000') AND regexp_full_match(
    $1, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?'
) THEN TRY_CAST($1 AS TIMESTAMP) END
