SELECT
    sequence_no,
    records.station_code,
    url,
    coalesce(reason, if(url IS NULL, 'unknown_station', NULL)) AS reason
FROM (${validate_stream_records}) AS records LEFT JOIN (${telemetry_requests}) USING (sequence_no)
