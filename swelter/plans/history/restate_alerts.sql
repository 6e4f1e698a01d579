SELECT
    station_code, obs_day, heat_index, alert, corrected_index,
    ${gapless_alert: corrected_index} AS corrected_alert,
    if(heat_index <> corrected_index, 'humid_term', 'band_gap') AS cause
FROM (${station_day_table})
WHERE heat_index IS NOT NULL AND corrected_alert <> alert
