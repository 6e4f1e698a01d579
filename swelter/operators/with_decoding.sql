-- The input's rows with the station, fields and typed summary of their JSON value.
WITH documents AS (
    SELECT *, if(json_valid(value), value, NULL)::JSON AS document FROM $input
),
envelopes AS (
    SELECT
        *,
        json_keys(document)[1] AS station_code,
        json_extract(document, '$.*')[1] AS fields
    FROM documents
),
measurements AS (
    SELECT
        *,
        ${json_number: fields -> 'TEMP_MED'} AS mean,
        ${json_number: fields -> 'TEMP_MIN'} AS low,
        ${json_number: fields -> 'TEMP_MAX'} AS high,
        ${json_number: fields -> 'UMID_MED'} AS moisture,
        (fields ->> 'TEMP_MED') IS NOT NULL AS has_mean,
        NOT has_mean
            AND (fields ->> 'TEMP_MIN') IS NOT NULL
            AND (fields ->> 'TEMP_MAX') IS NOT NULL AS uses_extremes,
        (has_mean OR uses_extremes) AND (fields ->> 'UMID_MED') IS NOT NULL AS uses_humidity
    FROM envelopes
),
judged AS (
    SELECT
        *,
        CASE
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed_json'
            WHEN json_type(fields) IS DISTINCT FROM 'OBJECT' THEN 'empty_envelope'
            WHEN NOT (json_keys(fields) @> ['TEMP_MED', 'TEMP_MIN', 'TEMP_MAX', 'UMID_MED'])
                THEN 'missing_field'
            WHEN uses_extremes AND (low IS NULL OR high IS NULL) THEN 'bad_number'
            WHEN uses_humidity AND (moisture IS NULL OR has_mean AND mean IS NULL) THEN 'bad_number'
        END AS reason
    FROM measurements
)
SELECT
    * EXCLUDE (document, mean, low, high, moisture, has_mean, uses_humidity),
    if(reason IS NULL, ${json_string: fields -> 'DT_MEDICAO'}, NULL) AS obs_date,
    if(reason IS NULL, ${json_string: fields -> 'DC_NOME'}, NULL) AS station_name,
    if(reason IS NULL, mean, NULL) AS temp_mean,
    if(reason IS NULL, low, NULL) AS temp_min,
    if(reason IS NULL, high, NULL) AS temp_max,
    if(reason IS NULL, moisture, NULL) AS humidity
FROM judged
