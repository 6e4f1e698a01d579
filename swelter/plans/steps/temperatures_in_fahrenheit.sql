SELECT response_pos, station_code, temp_mean * 9 / 5 + 32 AS temp_f, humidity
FROM observations
WHERE isfinite(temp_mean) AND isfinite(humidity)
