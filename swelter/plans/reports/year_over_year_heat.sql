WITH days AS MATERIALIZED (
    SELECT * FROM (${station_days_with_state}) WHERE corrected_index IS NOT NULL
)
SELECT
    later.state,
    later.obs_month,
    count(*) AS pair_count,
    count(DISTINCT later.station_code) AS station_count,
    avg(later.corrected_index) AS mean_index,
    avg(earlier.corrected_index) AS prior_mean_index,
    count(*) FILTER (later.corrected_index > 32) AS hot_days,
    count(*) FILTER (earlier.corrected_index > 32) AS prior_hot_days
FROM days AS later
JOIN days AS earlier
    ON earlier.station_code = later.station_code
    AND year(earlier.obs_day) = year(later.obs_day) - 1
    AND strftime(earlier.obs_day, '%m-%d') = strftime(later.obs_day, '%m-%d')
GROUP BY ALL
