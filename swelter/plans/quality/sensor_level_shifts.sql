WITH departures AS (
    SELECT station_code, obs_day, temp_mean - avg(temp_mean) OVER state_day AS departure
    FROM (${station_days_with_state})
    WHERE state IS NOT NULL AND temp_mean IS NOT NULL AND NOT imputed
    WINDOW state_day AS (PARTITION BY state, obs_day)
    QUALIFY count(*) OVER state_day >= 3
),
splits AS (
    SELECT
        station_code,
        obs_day AS shift_day,
        (count(*) OVER earlier)::INT AS days_before,
        (count(*) OVER later)::INT AS days_after,
        avg(departure) OVER later - avg(departure) OVER earlier AS shift
    FROM departures
    WINDOW
        series AS (PARTITION BY station_code ORDER BY obs_day),
        earlier AS (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT * FROM splits
WHERE days_before >= 30 AND days_after >= 30
QUALIFY abs(shift) >= 1 AND row_number() OVER (
    PARTITION BY station_code ORDER BY days_before * days_after * pow(shift, 2) DESC, shift_day
) = 1
