SELECT
    sequence_no, station_code, reason, obs_date, station_name,
    temp_mean, temp_min, temp_max, humidity
FROM (${with_decoding: stream_records})
