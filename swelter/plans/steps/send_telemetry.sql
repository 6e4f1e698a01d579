SELECT
    sequence_no,
    station_code,
    (outcome = 'delivered')::INT AS attempts,
    if(outcome = 'delivered', 200, NULL) AS http_status,
    outcome
FROM (${stream_enrich_and_deliver})
