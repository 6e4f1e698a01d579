-- The input's rows with an imputed mean, both heat indexes and the alert.
WITH with_mean AS (
    SELECT
        * REPLACE (coalesce(temp_mean, ${hundredths: (temp_max + temp_min) / 2}) AS temp_mean),
        raw.temp_mean IS NULL AND temp_min IS NOT NULL AND temp_max IS NOT NULL AS imputed
    FROM $input AS raw
)
SELECT * FROM (${with_heat: with_mean})
