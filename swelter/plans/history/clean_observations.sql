SELECT
    * REPLACE (
        if(temp_mean BETWEEN -60 AND 60, temp_mean, NULL) AS temp_mean,
        if(temp_min BETWEEN -60 AND 60, temp_min, NULL) AS temp_min,
        if(temp_max BETWEEN -60 AND 60, temp_max, NULL) AS temp_max,
        if(humidity BETWEEN 0 AND 100, humidity, NULL) AS humidity
    ),
    ${real_day: obs_date} AS obs_day
FROM observations
WHERE obs_day IS NOT NULL
