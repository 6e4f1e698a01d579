WITH remaining AS (
    SELECT * FROM (${accepted_records})
    WHERE obs_day IS NOT NULL AND alert <> 'N/A'
    QUALIFY obs_day = max(obs_day) OVER (PARTITION BY station_code ORDER BY sequence_no)
),
compared AS (
    SELECT *, lag(alert) OVER (PARTITION BY station_code ORDER BY sequence_no) AS previous_alert
    FROM remaining
)
SELECT
    sequence_no, station_code, obs_day, previous_alert, alert,
    CASE
        WHEN previous_alert IS NULL THEN 'first'
        WHEN ${alert_severity: alert} > ${alert_severity: previous_alert} THEN 'up'
        ELSE 'down'
    END AS direction
FROM compared
WHERE alert IS DISTINCT FROM previous_alert
