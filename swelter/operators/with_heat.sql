-- The input's rows with the formula's branch, both heat indexes and the alert.
WITH terms AS (
    SELECT
        *,
        temp_mean * 9 / 5 + 32 AS t,
        humidity AS h,
        1.1e0 * t - 10.3e0 + 0.047e0 * h AS s,
        -42.379e0 + 2.04901523e0 * t + 10.14333127e0 * h - 0.22475541e0 * t * h
            - 0.00683783e0 * pow(t, 2) - 0.05481717e0 * pow(h, 2)
            + 0.00122874e0 * pow(t, 2) * h + 0.00085282e0 * t * pow(h, 2)
            - 0.00000199e0 * pow(t, 2) * pow(h, 2) AS r,
        CASE
            WHEN s < 80 THEN 'simple'
            WHEN t BETWEEN 80 AND 112 AND h <= 13 THEN 'dry'
            WHEN t BETWEEN 80 AND 87 AND h > 85 THEN 'humid'
            ELSE 'regression'
        END AS branch
    FROM $input
),
fahrenheit AS (
    SELECT
        * EXCLUDE (t, h, s, r),
        CASE branch
            WHEN 'simple' THEN s
            WHEN 'dry' THEN r - (3.25e0 - 0.25e0 * h) * pow((17 - abs(t - 95)) / 17, 0.5e0)
            WHEN 'humid' THEN r + 0.02e0 * (h - 85) * (87 * t)
            ELSE r
        END AS deployed,
        if(branch = 'humid', r + 0.02e0 * (h - 85) * (87 - t), deployed) AS standard
    FROM terms
),
celsius AS (
    SELECT
        *,
        ${hundredths: (deployed - 32) * 5 / 9} AS heat_index,
        (standard - 32) * 5 / 9 AS unrounded_index,
        ${hundredths: unrounded_index} AS corrected_index
    FROM fahrenheit
)
SELECT
    *,
    CASE
        WHEN heat_index <= 27 THEN 'NORMAL'
        WHEN heat_index BETWEEN 27.1e0 AND 32 THEN 'CAUTELA'
        WHEN heat_index BETWEEN 32.1e0 AND 41 THEN 'CAUTELA EXTREMA'
        WHEN heat_index BETWEEN 41.1e0 AND 54 THEN 'PERIGO'
        WHEN heat_index > 54 THEN 'PERIGO EXTREMO'
        ELSE 'N/A'
    END AS alert
FROM celsius
