WITH revised AS (
    SELECT station_code, obs_day
    FROM (${clean_observations})
    GROUP BY ALL
    HAVING count(DISTINCT response_pos) > 1
)
SELECT
    date_trunc('month', obs_day)::DATE AS obs_month,
    earliest.alert AS first_alert,
    newest.alert AS final_alert,
    count(*) AS station_days,
    count(DISTINCT station_code) AS station_count
FROM revised
JOIN (${station_day_table}) AS earliest USING (station_code, obs_day)
JOIN (${merge_observations}) AS newest USING (station_code, obs_day)
GROUP BY ALL
