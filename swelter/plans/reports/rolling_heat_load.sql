SELECT
    station_code,
    obs_day,
    (count(corrected_index) OVER last_7)::INT AS days_7,
    avg(corrected_index) OVER last_7 AS mean_7,
    (count(corrected_index) OVER last_30)::INT AS days_30,
    max(corrected_index) OVER last_30 AS max_30,
    sum(if(corrected_index > 32, corrected_index - 32, 0)) OVER last_30 AS degree_days_30
FROM (${station_day_table})
WINDOW
    series AS (PARTITION BY station_code ORDER BY obs_day),
    last_7 AS (series RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW),
    last_30 AS (series RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
