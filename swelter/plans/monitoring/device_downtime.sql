-- Walk through all starts and ends in order, counting the outages that are open.
WITH outages AS (
    SELECT
        *,
        max(greatest(started_at, ended_at)) OVER () AS log_end,
        greatest(started_at, coalesce(ended_at, log_end)) AS until
    FROM device_outages
),
events AS (
    SELECT *, unnest([started_at, until]) AS instant, unnest([1, -1]) AS step
    FROM outages
),
walked AS (
    SELECT
        *,
        sum(step) OVER in_order AS open_outages,
        epoch_us(lead(instant) OVER in_order) - epoch_us(instant) AS micros
    FROM events
    WINDOW in_order AS (PARTITION BY device_token ORDER BY instant, step DESC, outage_id)
)
SELECT
    station_code,
    count(*) FILTER (step = 1) AS outages,
    count(*) FILTER (step = 1 AND open_outages = 1) AS interruptions,
    sum(micros) FILTER (open_outages > 0) / 3600e6 AS down_hours,
    bool_or(ended_at IS NULL) AS still_down
FROM walked JOIN routes USING (device_token)
GROUP BY station_code
