WITH days AS MATERIALIZED (SELECT * FROM (${station_days_with_state}) WHERE alert <> 'N/A')
SELECT
    today.state,
    today.alert,
    tomorrow.alert AS next_alert,
    count(*) AS pair_count,
    count(*) / sum(count(*)) OVER (PARTITION BY today.state, today.alert) AS probability
FROM days AS today
JOIN days AS tomorrow
    ON tomorrow.station_code = today.station_code AND tomorrow.obs_day = today.obs_day + 1
GROUP BY today.state, today.alert, tomorrow.alert
