WITH fetched AS (
    SELECT *, request_day::VARCHAR AS obs_date
    FROM (${with_first_summary: daily_responses})
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY station_code, request_day ORDER BY response_id) = 1
)
SELECT
    station_code,
    request_day,
    response_id,
    ${json_number: fields -> 'TEMP_MED'} AS temp_mean,
    ${json_number: fields -> 'UMID_MED'} AS humidity,
    ${summary_record: fields} AS value
FROM fetched ANTI JOIN (${accepted_records}) USING (station_code, obs_date)
