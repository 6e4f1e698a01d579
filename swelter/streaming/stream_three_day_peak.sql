WITH memberships AS (
    SELECT station_code, heat_index, unnest([obs_day - 2, obs_day - 1, obs_day]) AS period_start
    FROM (${accepted_records})
    WHERE heat_index IS NOT NULL AND ${utc_day: arrived_at} - obs_day <= 7
)
SELECT station_code, period_start, count(*) AS record_count, max(heat_index) AS peak_index
FROM memberships
GROUP BY ALL
