WITH listed AS (
    SELECT *
    FROM (${read_station_catalog}) LEFT JOIN (${previous_local_day}) USING (run_id)
    WHERE state = 'PE' AND station_type IN ('T', 'M')
),
checks AS (
    SELECT * FROM stream_status
    QUALIFY row_number() OVER (PARTITION BY checked_at ORDER BY check_id DESC) = 1
),
replies AS (
    SELECT *, request_day AS target_day
    FROM (${with_first_summary: daily_responses}) ASOF LEFT JOIN checks ON fetched_at >= checked_at
    QUALIFY row_number() OVER (
        PARTITION BY run_id, station_code, request_day ORDER BY response_id
    ) = 1
),
outcomes AS (
    SELECT
        *,
        CASE
            WHEN response_id IS NULL THEN 'no_response'
            WHEN reason IS NOT NULL THEN reason
            WHEN status IN ('ACTIVE', 'UPDATING') THEN 'published'
            ELSE 'stream_not_writable'
        END AS outcome,
        if(outcome = 'published', fields, NULL) AS sent
    FROM listed LEFT JOIN replies USING (run_id, station_code, target_day)
)
SELECT
    catalog_response_id,
    entry_pos,
    run_id,
    station_code,
    target_day,
    outcome,
    ${json_string: sent -> 'DT_MEDICAO'} AS obs_date,
    ${json_number: sent -> 'TEMP_MED'} AS temp_mean,
    ${json_number: sent -> 'UMID_MED'} AS humidity,
    if(outcome = 'published', ${summary_record: sent}, NULL) AS value
FROM outcomes
