WITH readings AS (
    SELECT
        station_code,
        obs_day,
        unnest(['temp_mean', 'temp_min', 'temp_max', 'humidity']) AS reading,
        unnest([if(imputed, NULL, temp_mean), temp_min, temp_max, humidity]) AS stuck_value
    FROM (${station_day_table})
),
labelled AS (
    SELECT *, obs_day - (row_number() OVER same_value)::INT AS run
    FROM readings
    WHERE stuck_value IS NOT NULL
    WINDOW same_value AS (PARTITION BY station_code, reading, stuck_value ORDER BY obs_day)
)
SELECT
    station_code,
    reading,
    min(obs_day) AS first_day,
    max(obs_day) AS last_day,
    count(*)::INT AS run_days,
    stuck_value
FROM labelled
GROUP BY station_code, reading, stuck_value, run
HAVING run_days >= 5
