SELECT station_code, obs_day, sequence_no, heat_index, alert
FROM (${accepted_records})
WHERE obs_day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_code, obs_day ORDER BY sequence_no) = 1
