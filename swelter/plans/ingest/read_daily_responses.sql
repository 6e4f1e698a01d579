WITH summaries AS (
    SELECT *, unnest(elements) AS fields, generate_subscripts(elements, 1) AS place
    FROM (${with_elements: daily_responses})
)
SELECT
    response_id,
    (place - 1)::INT AS element_pos,
    station_code,
    request_day,
    ${json_string: fields -> 'DT_MEDICAO'} AS obs_date,
    ${json_string: fields -> 'DC_NOME'} AS station_name,
    ${json_number: fields -> 'TEMP_MED'} AS temp_mean,
    ${json_number: fields -> 'TEMP_MIN'} AS temp_min,
    ${json_number: fields -> 'TEMP_MAX'} AS temp_max,
    ${json_number: fields -> 'UMID_MED'} AS humidity
FROM summaries
