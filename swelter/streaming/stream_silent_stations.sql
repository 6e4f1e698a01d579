WITH heard AS (SELECT DISTINCT station_code, arrived_at FROM (${accepted_records})),
pauses AS (
    SELECT
        station_code,
        arrived_at AS last_heard_at,
        lead(arrived_at) OVER (PARTITION BY station_code ORDER BY arrived_at) AS resumed_at,
        (SELECT max(arrived_at) FROM stream_records) AS stream_end
    FROM heard
)
SELECT
    * EXCLUDE (stream_end),
    (epoch_us(coalesce(resumed_at, stream_end)) - epoch_us(last_heard_at)) / 3600e6 AS silent_hours
FROM pauses
WHERE silent_hours > 36
