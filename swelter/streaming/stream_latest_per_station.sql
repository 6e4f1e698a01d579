SELECT station_code, obs_day, sequence_no, arrived_at, heat_index, alert
FROM (${accepted_records})
WHERE obs_day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY obs_day DESC, sequence_no DESC) = 1
