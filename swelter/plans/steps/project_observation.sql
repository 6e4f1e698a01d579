SELECT response_pos, station_code, temp_mean, temp_min, temp_max, humidity, obs_date, station_name
FROM observations
