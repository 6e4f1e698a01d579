WITH days AS MATERIALIZED (${station_day_table}),
gaps AS (
    SELECT
        station_code,
        obs_day AS opened,
        lead(obs_day) OVER anchors - obs_day AS n,
        temp_mean AS mean_a,
        lead(temp_mean) OVER anchors AS mean_b,
        humidity AS humidity_a,
        lead(humidity) OVER anchors AS humidity_b
    FROM days
    WHERE heat_index IS NOT NULL
    WINDOW anchors AS (PARTITION BY station_code ORDER BY obs_day)
    QUALIFY n BETWEEN 2 AND 4
),
steps AS (
    SELECT *, opened + k AS obs_day FROM (SELECT *, unnest(range(1, n))::INT AS k FROM gaps)
),
filled AS (
    SELECT
        station_code,
        obs_day,
        imputed IS NOT NULL AS had_row,
        coalesce(temp_mean, mean_a + (mean_b - mean_a) * k / n) AS temp_mean,
        coalesce(humidity, humidity_a + (humidity_b - humidity_a) * k / n) AS humidity
    FROM steps LEFT JOIN days USING (station_code, obs_day)
)
SELECT station_code, obs_day, had_row, temp_mean, humidity, heat_index, alert
FROM (${with_heat: filled})
