CASE
    WHEN regexp_full_match(
        ($input) ->> '$', ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
    ) AND isfinite(TRY_CAST(($input) ->> '$' AS DOUBLE))
    THEN TRY_CAST(($input) ->> '$' AS DOUBLE)
END
