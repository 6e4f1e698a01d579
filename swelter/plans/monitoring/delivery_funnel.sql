SELECT
    request_day,
    count(DISTINCT replies.station_code) AS asked,
    count(DISTINCT replies.station_code) FILTER (replies.reason IS NULL) AS fetched,
    count(DISTINCT records.station_code) AS streamed,
    count(DISTINCT routes.station_code) AS routed,
    count(DISTINCT routes.station_code) FILTER (posts.http_status BETWEEN 200 AND 299) AS confirmed
FROM (${with_first_summary: daily_responses}) AS replies
LEFT JOIN (${accepted_records}) AS records
    ON records.station_code = if(replies.reason IS NULL, replies.station_code, NULL)
    AND obs_day = request_day
LEFT JOIN routes ON routes.station_code = records.station_code
LEFT JOIN telemetry_posts AS posts ON posts.sequence_no = records.sequence_no
GROUP BY request_day
