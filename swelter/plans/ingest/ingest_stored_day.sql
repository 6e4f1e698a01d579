WITH firsts AS (
    SELECT * FROM observations
    WHERE obs_date = '2024-01-15'
    QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY response_pos) = 1
)
SELECT
    catalog_pos, station_code, records.station_name, obs_date,
    temp_mean, temp_min, temp_max, humidity, value
FROM stations JOIN (${with_record: firsts}) AS records USING (station_code)
WHERE state = 'PE' AND station_type IN ('T', 'M')
