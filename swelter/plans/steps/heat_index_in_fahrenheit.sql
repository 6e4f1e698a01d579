SELECT response_pos, station_code, branch, deployed, standard AS corrected
FROM (${with_heat: observations})
WHERE isfinite(temp_mean) AND isfinite(humidity)
