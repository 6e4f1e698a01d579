SELECT * FROM (${project_observation}) WHERE obs_date = '2024-01-15'
