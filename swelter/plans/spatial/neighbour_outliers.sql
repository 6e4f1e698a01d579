WITH measured AS MATERIALIZED (
    SELECT * FROM (${station_day_table}) WHERE temp_mean IS NOT NULL AND NOT imputed
),
changes AS MATERIALIZED (
    SELECT today.station_code, today.obs_day, today.temp_mean - yesterday.temp_mean AS change
    FROM measured AS today
    JOIN measured AS yesterday
        ON yesterday.station_code = today.station_code AND yesterday.obs_day = today.obs_day - 1
)
SELECT
    own.station_code,
    own.obs_day,
    own.change AS own_change,
    list_sort(list(other.change))[(count(*) + 1) // 2] AS neighbour_change,
    count(*)::INT AS neighbour_count
FROM changes AS own
JOIN (${nearest_stations}) USING (station_code)
JOIN changes AS other ON other.station_code = neighbour_code AND other.obs_day = own.obs_day
GROUP BY own.station_code, own.obs_day, own.change
HAVING neighbour_count >= 2 AND abs(own_change - neighbour_change) > 5
