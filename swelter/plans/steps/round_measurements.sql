SELECT
    response_pos,
    station_code,
    (temp_max + temp_min) / 2 AS midpoint,
    ${hundredths: midpoint} AS rounded
FROM observations
WHERE isfinite(midpoint)
