SELECT
    sequence_no,
    station_code,
    ${filled_text: 'TEMP_MED'} AS temp_mean,
    ${filled_text: 'TEMP_MIN'} AS temp_min,
    ${filled_text: 'TEMP_MAX'} AS temp_max,
    ${filled_text: 'UMID_MED'} AS humidity,
    ${filled_text: 'DT_MEDICAO'} AS obs_date,
    ${filled_text: 'DC_NOME'} AS station_name
FROM (${with_decoding: stream_records})
WHERE json_type(fields) = 'OBJECT'
