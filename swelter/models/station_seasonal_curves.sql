-- Least squares in two steps: take the cosine out of both the index and the sine, then regress.
WITH days AS MATERIALIZED (
    SELECT
        station_code,
        obs_day,
        corrected_index AS y,
        cos(2 * pi() / 365.25e0 * (obs_day - DATE '2022-01-01')) AS u,
        sin(2 * pi() / 365.25e0 * (obs_day - DATE '2022-01-01')) AS v
    FROM (${station_day_table})
    WHERE corrected_index IS NOT NULL
),
on_cosine AS (
    SELECT station_code, regr_slope(y, u) AS y_on_u, regr_slope(v, u) AS v_on_u
    FROM days
    GROUP BY station_code
    HAVING count(*) >= 300 AND count(DISTINCT month(obs_day)) = 12
),
curves AS (
    SELECT station_code, regr_slope(y - y_on_u * u, v - v_on_u * u) AS c, y_on_u - c * v_on_u AS b
    FROM days JOIN on_cosine USING (station_code)
    GROUP BY station_code, y_on_u, v_on_u
)
SELECT
    station_code,
    count(*) AS day_count,
    avg(y - b * u - c * v) AS base_level,
    sqrt(b * b + c * c) AS amplitude,
    if(amplitude < 0.001e0, NULL, fmod(atan2(c, b) / 2 / pi() + 1, 1) * 365.25e0)
        AS peak_offset_days,
    stddev_pop(y - b * u - c * v) AS rms_error
FROM days JOIN curves USING (station_code)
GROUP BY station_code, b, c
