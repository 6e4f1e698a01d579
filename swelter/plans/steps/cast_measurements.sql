SELECT
    sequence_no,
    station_code,
    ${json_number: fields -> 'TEMP_MED'} AS temp_mean,
    ${json_number: fields -> 'TEMP_MIN'} AS temp_min,
    ${json_number: fields -> 'TEMP_MAX'} AS temp_max,
    ${json_number: fields -> 'UMID_MED'} AS humidity
FROM (${with_decoding: stream_records})
WHERE json_type(fields) = 'OBJECT'
