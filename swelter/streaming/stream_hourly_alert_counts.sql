SELECT
    ${hour_start: arrived_at} AS hour_start,
    state,
    alert,
    count(*) AS record_count,
    max(heat_index) AS max_heat_index
FROM (${accepted_records}) LEFT JOIN (${station_directory}) USING (station_code)
GROUP BY ALL
