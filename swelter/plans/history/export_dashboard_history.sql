SELECT
    station_code,
    obs_day::VARCHAR AS obs_date,
    coalesce(station_name, 'N/A') AS station_name,
    ${exported_number: temp_mean} AS temp_mean,
    ${exported_number: temp_min} AS temp_min,
    ${exported_number: temp_max} AS temp_max,
    ${exported_number: humidity} AS humidity,
    ${exported_number: heat_index} AS heat_index,
    alert
FROM (${station_day_table})
