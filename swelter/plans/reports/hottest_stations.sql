SELECT
    state,
    obs_day,
    (row_number() OVER hottest_first)::INT AS rank_no,
    station_code,
    directory.station_name,
    corrected_index
FROM (${station_day_table}) LEFT JOIN (${station_directory}) AS directory USING (station_code)
WHERE corrected_index IS NOT NULL
WINDOW hottest_first AS (PARTITION BY state, obs_day ORDER BY corrected_index DESC, station_code)
QUALIFY rank_no <= 10
