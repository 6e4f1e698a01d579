CASE
    WHEN $input <= 27 THEN 'NORMAL'
    WHEN $input <= 32 THEN 'CAUTELA'
    WHEN $input <= 41 THEN 'CAUTELA EXTREMA'
    WHEN $input <= 54 THEN 'PERIGO'
    WHEN $input > 54 THEN 'PERIGO EXTREMO'
    ELSE 'N/A'
END
