SELECT
    sequence_no,
    station_code,
    'https://dashboard.invalid/api/v1/' || device_token || '/telemetry' AS url,
    json_array(shown)::VARCHAR AS body,
    len(json_keys(shown))::INT AS field_count,
    shown ->> 'HI_ALERTA' AS alert
FROM (${dashboard_objects}) JOIN routes USING (station_code)
