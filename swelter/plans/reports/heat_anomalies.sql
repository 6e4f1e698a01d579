WITH days AS MATERIALIZED (
    SELECT *, month(obs_day) AS month_of_year
    FROM (${station_day_table})
    WHERE corrected_index IS NOT NULL
),
baselines AS (
    SELECT
        station_code,
        month_of_year,
        count(*) AS baseline_days,
        avg(corrected_index) AS normal_index,
        list_sort(list(corrected_index))[(9 * count(*) + 9) // 10] AS threshold_index
    FROM days
    GROUP BY station_code, month_of_year
)
SELECT
    station_code, obs_day, corrected_index, baseline_days, normal_index, threshold_index,
    corrected_index - normal_index AS anomaly
FROM days JOIN baselines USING (station_code, month_of_year)
WHERE baseline_days >= 20 AND corrected_index > threshold_index
