SELECT
    sequence_no,
    records.station_code,
    coalesce(records.reason, if(device_token IS NULL, 'unknown_station', 'delivered')) AS outcome,
    heat_index,
    alert,
    if(outcome = 'delivered', json_array(shown)::VARCHAR, NULL) AS body
FROM (${validate_stream_records}) AS records
LEFT JOIN routes USING (station_code)
LEFT JOIN (${dashboard_objects}) USING (sequence_no)
