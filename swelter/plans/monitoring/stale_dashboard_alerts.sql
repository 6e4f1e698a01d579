WITH records AS MATERIALIZED (
    SELECT sequence_no, station_code, arrived_at, obs_day, alert
    FROM (${accepted_records}) JOIN routes USING (station_code)
),
successes AS MATERIALIZED (
    SELECT station_code, posted_at, post_id, alert
    FROM telemetry_posts JOIN records USING (sequence_no)
    WHERE http_status BETWEEN 200 AND 299
),
moments AS (
    SELECT station_code, arrived_at AS moment FROM records
    UNION
    SELECT station_code, posted_at FROM successes
),
alerts AS (
    SELECT
        *,
        (
            SELECT first(alert ORDER BY obs_day DESC, sequence_no DESC) FROM records
            WHERE station_code = moments.station_code
                AND arrived_at <= moment
                AND obs_day IS NOT NULL
        ) AS due_alert,
        (
            SELECT first(alert ORDER BY posted_at DESC, post_id DESC) FROM successes
            WHERE station_code = moments.station_code AND posted_at <= moment
        ) AS shown_alert
    FROM moments
),
states AS (
    SELECT *, due_alert IS NOT NULL AND due_alert IS DISTINCT FROM shown_alert AS stale FROM alerts
),
turns AS (
    SELECT * FROM states
    QUALIFY stale <> lag(stale, 1, false) OVER (PARTITION BY station_code ORDER BY moment)
)
SELECT
    station_code,
    moment AS stale_from,
    lead(moment) OVER (PARTITION BY station_code ORDER BY moment) AS stale_until,
    due_alert,
    shown_alert
FROM turns
QUALIFY stale AND (stale_until IS NULL OR stale_until > moment + INTERVAL 10 MINUTES)
