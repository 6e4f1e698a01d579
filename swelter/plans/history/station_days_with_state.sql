SELECT days.*, state, date_trunc('month', obs_day)::DATE AS obs_month
FROM (${station_day_table}) AS days LEFT JOIN (${station_directory}) USING (station_code)
