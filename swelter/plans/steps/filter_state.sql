SELECT catalog_pos, station_code, station_type, state FROM stations WHERE state = 'PE'
