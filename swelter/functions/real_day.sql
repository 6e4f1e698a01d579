CASE
    WHEN length($input) = 10 AND TRY_CAST($input AS DATE)::VARCHAR = $input
    THEN TRY_CAST($input AS DATE)
END
