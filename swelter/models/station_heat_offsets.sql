WITH RECURSIVE days AS MATERIALIZED (
    SELECT station_code, state, obs_day, corrected_index
    FROM (${station_days_with_state})
    WHERE corrected_index IS NOT NULL AND state IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY state, obs_day) >= 2
),
offsets AS (
    SELECT 0 AS sweep, station_code, state, count(*) AS day_count, 0e0 AS heat_offset
    FROM days
    GROUP BY station_code, state
    UNION ALL
    SELECT sweep + 1, station_code, state, count(*), avg(corrected_index - level)
    FROM (
        SELECT *, avg(corrected_index - heat_offset) OVER (PARTITION BY state, obs_day) AS level
        FROM days JOIN offsets USING (station_code, state)
        WHERE sweep < 10
    )
    GROUP BY sweep, station_code, state
)
SELECT station_code, state, day_count, heat_offset FROM offsets WHERE sweep = 10
