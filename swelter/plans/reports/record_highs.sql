SELECT
    station_code,
    obs_day,
    corrected_index,
    max(corrected_index) OVER earlier AS previous_record,
    (min({'coolness': -corrected_index, 'day': obs_day}) OVER earlier).day AS previous_record_day
FROM (${station_day_table})
WHERE corrected_index IS NOT NULL
WINDOW earlier AS (
    PARTITION BY station_code ORDER BY obs_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER earlier >= 30 AND corrected_index > previous_record
