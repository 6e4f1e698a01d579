SELECT
    records.sequence_no,
    station_code,
    min(posted_at) AS confirmed_at,
    confirmed_at IS NOT NULL AS on_time
FROM (${accepted_records}) AS records
LEFT JOIN telemetry_posts AS posts
    ON posts.sequence_no = records.sequence_no
    AND http_status BETWEEN 200 AND 299
    AND posted_at BETWEEN arrived_at AND arrived_at + INTERVAL 10 MINUTES
GROUP BY records.sequence_no, station_code
