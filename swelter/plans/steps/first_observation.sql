SELECT * FROM (${project_observation})
WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_code, obs_date ORDER BY response_pos) = 1
