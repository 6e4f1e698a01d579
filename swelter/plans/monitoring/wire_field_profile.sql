WITH entries AS (
    SELECT
        sequence_no,
        station_code,
        arrived_at,
        unnest(json_keys(fields)) AS field_name,
        unnest(json_extract(fields, '$.*')) AS content
    FROM (${with_decoding: stream_records})
    WHERE reason IS NULL OR reason IN ('missing_field', 'bad_number')
)
SELECT
    ${utc_day: arrived_at} AS arrival_day,
    field_name,
    CASE coalesce(json_type(content), 'NULL')
        WHEN 'NULL' THEN 'json_null'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'VARCHAR' THEN if(${json_number: content} IS NULL, 'other_string', 'numeric_string')
        ELSE 'number'
    END AS value_kind,
    count(*) AS record_count,
    count(DISTINCT station_code) AS station_count,
    min(sequence_no) AS first_sequence_no
FROM entries
GROUP BY ALL
