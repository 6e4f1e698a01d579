WITH days AS MATERIALIZED (SELECT * FROM (${station_day_table}) WHERE corrected_index IS NOT NULL),
thresholds AS (
    SELECT
        station_code,
        count(*) AS day_count,
        list_sort(list(corrected_index))[(9 * count(*) + 9) // 10] AS threshold_index
    FROM days
    GROUP BY station_code
)
SELECT
    station_code,
    day_count,
    threshold_index,
    count(*) AS exceedances,
    avg(corrected_index - threshold_index) AS tail_scale,
    threshold_index + tail_scale * ln(365.25e0 * exceedances / day_count) AS level_1_year,
    threshold_index + tail_scale * ln(3652.5e0 * exceedances / day_count) AS level_10_years
FROM days JOIN thresholds USING (station_code)
WHERE day_count >= 300 AND corrected_index > threshold_index
GROUP BY station_code, day_count, threshold_index
HAVING exceedances >= 10
