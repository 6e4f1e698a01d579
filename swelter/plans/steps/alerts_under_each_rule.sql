SELECT
    response_pos, station_code, heat_index, alert,
    ${gapless_alert: heat_index} AS gapless_alert,
    ${gapless_alert: corrected_index} AS corrected_alert
FROM (${with_heat: observations})
WHERE isfinite(temp_mean) AND isfinite(humidity)
