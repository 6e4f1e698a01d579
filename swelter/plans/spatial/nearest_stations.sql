WITH located AS (SELECT * FROM (${station_directory}) WHERE latitude IS NOT NULL),
pairs AS (
    SELECT
        here.station_code,
        there.station_code AS neighbour_code,
        2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians(there.latitude - here.latitude) / 2), 2)
            + cos(radians(here.latitude)) * cos(radians(there.latitude))
                * pow(sin(radians(there.longitude - here.longitude) / 2), 2)
        ))) AS distance_km
    FROM located AS here JOIN located AS there ON here.station_code <> there.station_code
)
SELECT station_code, (row_number() OVER closest_first)::INT AS rank_no, neighbour_code, distance_km
FROM pairs
WINDOW closest_first AS (PARTITION BY station_code ORDER BY distance_km, neighbour_code)
QUALIFY rank_no <= 5
