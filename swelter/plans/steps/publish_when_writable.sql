WITH checks AS (
    SELECT * FROM stream_status
    QUALIFY row_number() OVER (PARTITION BY checked_at ORDER BY check_id DESC) = 1
)
SELECT
    response_id,
    station_code,
    ${summary_record: fields} AS value,
    if(status IN ('ACTIVE', 'UPDATING'), NULL, 'stream_not_writable') AS reason
FROM (${with_first_summary: daily_responses}) AS replies
ASOF LEFT JOIN checks ON fetched_at >= checked_at
WHERE replies.reason IS NULL
