SELECT
    response_pos,
    station_code,
    temp_min,
    temp_max,
    coalesce(temp_mean, ${hundredths: midpoint}, midpoint) AS temp_mean,
    raw.temp_mean IS NULL AND midpoint IS NOT NULL AS imputed
FROM (SELECT *, (temp_max + temp_min) / 2 AS midpoint FROM observations) AS raw
