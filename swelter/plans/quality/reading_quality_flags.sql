WITH judged AS (
    SELECT DISTINCT
        *,
        temp_mean BETWEEN -60 AND 60 AS mean_ok,
        temp_min BETWEEN -60 AND 60 AS min_ok,
        temp_max BETWEEN -60 AND 60 AS max_ok
    FROM observations
),
flagged AS (
    SELECT *, 'bad_date' AS flag FROM judged WHERE ${real_day: obs_date} IS NULL
    UNION ALL
    SELECT *, 'no_readings' FROM judged
    WHERE temp_mean IS NULL AND temp_min IS NULL AND temp_max IS NULL AND humidity IS NULL
    UNION ALL
    SELECT *, 'temperature_range' FROM judged WHERE NOT mean_ok OR NOT min_ok OR NOT max_ok
    UNION ALL
    SELECT *, 'humidity_range' FROM judged WHERE humidity NOT BETWEEN 0 AND 100
    UNION ALL
    SELECT *, 'min_above_max' FROM judged WHERE min_ok AND max_ok AND temp_min > temp_max
    UNION ALL
    SELECT *, 'mean_outside_extremes' FROM judged
    WHERE mean_ok AND min_ok AND max_ok
        AND temp_min <= temp_max
        AND (temp_mean < temp_min OR temp_mean > temp_max)
)
SELECT response_pos, flag, station_code, obs_date FROM flagged
