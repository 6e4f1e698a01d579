WITH hot AS (
    SELECT *, obs_day - (row_number() OVER (PARTITION BY station_code ORDER BY obs_day))::INT AS run
    FROM (${station_day_table})
    WHERE corrected_index > 32
)
SELECT
    station_code,
    min(obs_day) AS first_day,
    max(obs_day) AS last_day,
    count(*)::INT AS wave_days,
    max(corrected_index) AS peak_index,
    first(obs_day ORDER BY corrected_index DESC, obs_day) AS peak_day,
    sum(corrected_index - 32) AS degree_days
FROM hot
GROUP BY station_code, run
HAVING wave_days >= 3
