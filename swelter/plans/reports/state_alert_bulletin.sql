SELECT
    state,
    obs_day,
    count(*) AS station_count,
    count(*) FILTER (alert = 'NORMAL') AS n_normal,
    count(*) FILTER (alert = 'CAUTELA') AS n_cautela,
    count(*) FILTER (alert = 'CAUTELA EXTREMA') AS n_cautela_extrema,
    count(*) FILTER (alert = 'PERIGO') AS n_perigo,
    count(*) FILTER (alert = 'PERIGO EXTREMO') AS n_perigo_extremo,
    count(heat_index) FILTER (alert = 'N/A') AS n_band_gap,
    count(*) FILTER (heat_index IS NULL) AS n_no_index,
    coalesce(arg_max(alert, ${alert_severity: alert}), 'N/A') AS worst_alert
FROM (${station_days_with_state})
GROUP BY state, obs_day
