SELECT catalog_pos, summaries.*
FROM (${filter_state}) JOIN (${first_observation}) AS summaries USING (station_code)
