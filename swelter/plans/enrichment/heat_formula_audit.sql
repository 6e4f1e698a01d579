SELECT
    response_pos, station_code, temp_mean, humidity, branch, heat_index, corrected_index,
    ${hundredths: heat_index - corrected_index} AS difference
FROM (${with_heat: observations})
WHERE isfinite(temp_mean) AND isfinite(humidity)
