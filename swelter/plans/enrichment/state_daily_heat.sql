WITH firsts AS (
    SELECT min(response_pos) AS response_pos
    FROM observations
    WHERE obs_date IS NOT NULL
    GROUP BY station_code, obs_date
)
SELECT DISTINCT catalog_pos, obs_date, station_code, temp_mean, humidity, heat_index, alert
FROM firsts
JOIN (${enrich_observations}) USING (response_pos)
JOIN stations USING (station_code)
WHERE state = 'PE'
