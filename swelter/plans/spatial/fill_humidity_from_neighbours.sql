WITH days AS MATERIALIZED (${station_day_table}),
donors AS (
    SELECT
        near.station_code, obs_day, humidity AS given,
        pow(greatest(distance_km, 1), -2) AS weight
    FROM (${nearest_stations}) AS near JOIN days ON days.station_code = near.neighbour_code
    WHERE humidity IS NOT NULL
),
estimates AS (
    SELECT
        station_code,
        obs_day,
        temp_mean,
        count(given)::INT AS donor_count,
        greatest(min(given), least(sum(given * weight) / sum(weight), max(given))) AS humidity
    FROM days LEFT JOIN donors USING (station_code, obs_day)
    WHERE temp_mean IS NOT NULL AND days.humidity IS NULL
    GROUP BY station_code, obs_day, temp_mean
)
SELECT
    station_code,
    obs_day,
    temp_mean,
    donor_count,
    humidity AS humidity_estimate,
    unrounded_index AS index_estimate
FROM (${with_heat: estimates})
