-- Each accepted record with the object that the dashboard gets for it.
WITH records AS MATERIALIZED (${accepted_records}),
entries AS (
    SELECT sequence_no, 0 AS place, name, ${shortest_json: content} AS content
    FROM (
        SELECT *, unnest(json_keys(fields)) AS name, unnest(json_extract(fields, '$.*')) AS content
        FROM records
    )
    WHERE name NOT IN ('HI', 'HI_ALERTA') AND NOT (name = 'TEMP_MED' AND uses_extremes)
    UNION ALL
    SELECT sequence_no, 1, 'TEMP_MED', to_json(temp_mean) FROM records WHERE uses_extremes
    UNION ALL
    SELECT sequence_no, 2, 'HI', to_json(heat_index) FROM records
    UNION ALL
    SELECT sequence_no, 3, 'HI_ALERTA', to_json(alert) FROM records
),
objects AS (
    SELECT
        sequence_no,
        to_json(map(
            list(name ORDER BY place, name),
            list(if(json_type(content) <> 'NULL', content, '"N/A"'::JSON) ORDER BY place, name)
        )) AS shown
    FROM entries
    GROUP BY sequence_no
)
SELECT * FROM records JOIN objects USING (sequence_no)
