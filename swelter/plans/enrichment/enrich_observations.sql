WITH uses AS (
    SELECT
        *,
        temp_mean IS NULL AND temp_min IS NOT NULL AND temp_max IS NOT NULL AS uses_extremes,
        (temp_mean IS NOT NULL OR uses_extremes) AND humidity IS NOT NULL AS uses_humidity
    FROM observations
),
usable AS (
    SELECT * FROM uses
    WHERE (NOT uses_extremes OR isfinite(temp_min) AND isfinite(temp_max))
        AND (NOT uses_humidity OR isfinite(humidity) AND isfinite(coalesce(temp_mean, 0)))
)
SELECT response_pos, station_code, obs_date, temp_mean, imputed, humidity, heat_index, alert
FROM (${with_enrichment: usable})
