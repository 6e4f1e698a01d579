SELECT response_pos, station_code, value FROM (${with_record: observations})
