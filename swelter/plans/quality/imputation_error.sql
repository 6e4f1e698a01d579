WITH hidden AS (
    SELECT
        state,
        obs_month,
        humidity,
        days.temp_mean AS measured,
        alert AS measured_alert,
        ${hundredths: (temp_max + temp_min) / 2} AS temp_mean
    FROM (${station_days_with_state}) AS days
    WHERE NOT imputed AND days.temp_mean + temp_min + temp_max + humidity IS NOT NULL
)
SELECT
    state,
    obs_month,
    count(*) AS station_days,
    avg(temp_mean - measured) AS mean_error,
    avg(abs(temp_mean - measured)) AS mean_abs_error,
    sqrt(avg(pow(temp_mean - measured, 2))) AS rms_error,
    count(*) FILTER (alert <> measured_alert) AS alerts_changed
FROM (${with_heat: hidden})
GROUP BY state, obs_month
