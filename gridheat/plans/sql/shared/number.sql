CASE WHEN regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
          AND isfinite(TRY_CAST(field AS DOUBLE))
     THEN TRY_CAST(field AS DOUBLE) END
