-- The input's observations with finite readings only, and with their stream record.
WITH finite AS (
    SELECT * REPLACE (
        if(isfinite(temp_mean), temp_mean, NULL) AS temp_mean,
        if(isfinite(temp_min), temp_min, NULL) AS temp_min,
        if(isfinite(temp_max), temp_max, NULL) AS temp_max,
        if(isfinite(humidity), humidity, NULL) AS humidity
    )
    FROM $input
),
summaries AS (
    SELECT
        *,
        json_object(
            'TEMP_MED', temp_mean, 'TEMP_MIN', temp_min, 'TEMP_MAX', temp_max, 'UMID_MED', humidity,
            'DT_MEDICAO', obs_date, 'DC_NOME', station_name
        ) AS fields
    FROM finite
)
SELECT * EXCLUDE (fields), json_object(station_code, fields)::VARCHAR AS value FROM summaries
