-- What a replay of the archive returns, but for the shard, which is the stream's choice.
WITH firsts AS (
    SELECT * FROM observations
    WHERE (${real_day: obs_date}) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_code, obs_date ORDER BY response_pos) = 1
),
published AS MATERIALIZED (SELECT value FROM (${with_record: firsts})),
decoded AS MATERIALIZED (${with_decoding: published}),
ended AS (
    SELECT
        station_code,
        obs_date::DATE AS obs_day,
        row_number() OVER (PARTITION BY station_code ORDER BY obs_date)::INT AS stream_no,
        coalesce(reason, if(device_token IS NULL, 'unknown_station', 'delivered')) AS outcome,
        heat_index,
        alert
    FROM (${with_enrichment: decoded}) LEFT JOIN routes USING (station_code)
)
SELECT
    station_code, obs_day, stream_no, outcome,
    if(outcome = 'delivered', stream_no, NULL) AS received_no,
    heat_index, alert
FROM ended
