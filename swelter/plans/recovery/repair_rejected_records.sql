WITH unwrapped AS MATERIALIZED (
    SELECT
        sequence_no,
        reason AS old_reason,
        coalesce(${json_string: if(json_valid(value), value, NULL)::JSON}, value) AS value
    FROM (${with_decoding: stream_records})
    WHERE reason IS NOT NULL
),
patched AS MATERIALIZED (
    SELECT
        sequence_no,
        old_reason,
        CASE
            WHEN json_type(fields) = 'OBJECT' THEN json_object(station_code, json_object(
                'TEMP_MED', ${repaired_measurement: fields -> 'TEMP_MED'},
                'TEMP_MIN', ${repaired_measurement: fields -> 'TEMP_MIN'},
                'TEMP_MAX', ${repaired_measurement: fields -> 'TEMP_MAX'},
                'UMID_MED', ${repaired_measurement: fields -> 'UMID_MED'}
            ))::VARCHAR
            ELSE value
        END AS value
    FROM (${with_decoding: unwrapped})
),
replayed AS MATERIALIZED (${with_decoding: patched})
SELECT
    sequence_no,
    old_reason,
    reason AS new_reason,
    station_code,
    heat_index,
    if(reason IS NULL, alert, NULL) AS alert
FROM (${with_enrichment: replayed})
