SELECT
    CASE grouping(state, station_code)
        WHEN 0 THEN 'station'
        WHEN 1 THEN 'state'
        ELSE 'network'
    END AS grain,
    obs_month,
    state,
    station_code,
    count(*) AS station_days,
    count(DISTINCT station_code) AS station_count,
    avg(corrected_index) AS mean_index,
    max(corrected_index) AS max_index,
    count(*) FILTER (corrected_index > 32) AS hot_days,
    count(*) FILTER (corrected_index > 41) AS danger_days
FROM (${station_days_with_state})
WHERE corrected_index IS NOT NULL
GROUP BY obs_month, ROLLUP (state, station_code)
