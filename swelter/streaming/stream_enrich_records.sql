SELECT
    sequence_no, station_code, obs_date, obs_day, heat_index, alert,
    json_object(station_code, shown)::VARCHAR AS enriched
FROM (${dashboard_objects})
