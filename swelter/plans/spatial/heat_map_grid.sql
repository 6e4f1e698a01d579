SELECT
    floor(latitude * 2) / 2 AS cell_south,
    floor(longitude * 2) / 2 AS cell_west,
    obs_day,
    count(*) AS station_count,
    avg(corrected_index) AS mean_index,
    max(corrected_index) AS max_index,
    count(*) FILTER (corrected_index > 41) AS danger_stations
FROM (${station_day_table}) JOIN (${station_directory}) USING (station_code)
WHERE corrected_index IS NOT NULL AND latitude IS NOT NULL
GROUP BY ALL
