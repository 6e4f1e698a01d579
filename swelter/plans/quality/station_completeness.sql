WITH days AS (
    SELECT
        *,
        obs_day - coalesce(lag(obs_day) OVER in_month + 1, obs_month) AS gap_before,
        coalesce(lead(obs_day) OVER in_month - 1, last_day(obs_month)) - obs_day AS gap_after
    FROM (${station_days_with_state})
    WINDOW in_month AS (PARTITION BY station_code, obs_month ORDER BY obs_day)
)
SELECT
    station_code,
    obs_month,
    count(*)::INT AS days_reported,
    (count(*) FILTER (imputed))::INT AS days_imputed,
    count(heat_index)::INT AS days_with_index,
    count(heat_index) / day(last_day(obs_month)) AS coverage,
    max(greatest(gap_before, gap_after))::INT AS longest_gap
FROM days
GROUP BY station_code, obs_month
