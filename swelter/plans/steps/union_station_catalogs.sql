SELECT catalog_pos, station_code, station_type, state FROM stations WHERE station_type = 'T'
UNION ALL
SELECT catalog_pos, station_code, station_type, state FROM stations WHERE station_type = 'M'
