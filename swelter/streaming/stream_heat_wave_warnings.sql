SELECT
    station_code,
    obs_day,
    min(heat_index) OVER wave AS lowest_index,
    max(sequence_no) OVER wave AS completed_by
FROM (${stream_drop_repeats})
WHERE heat_index > 32
WINDOW wave AS (PARTITION BY station_code ORDER BY obs_day RANGE INTERVAL 2 DAYS PRECEDING)
QUALIFY count(*) OVER wave = 3
