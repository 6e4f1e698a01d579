-- Parquet's statistics leave NaN out, so the range checks alone could be optimized away.
WITH entries AS (
    SELECT
        *,
        isfinite(latitude + longitude)
            AND latitude BETWEEN -90 AND 90
            AND longitude BETWEEN -180 AND 180 AS located
    FROM stations
    WHERE station_code IS NOT NULL
)
SELECT
    station_code,
    state,
    station_name,
    if(located, latitude, NULL) AS latitude,
    if(located, longitude, NULL) AS longitude,
    count(*) OVER station AS entries,
    list_has_all(list(station_type) OVER station, ['T', 'M']) AS in_both_catalogs,
    count(DISTINCT state) OVER station > 1 AS state_conflict
FROM entries
WINDOW station AS (PARTITION BY station_code)
QUALIFY catalog_pos = min(catalog_pos) OVER station
