WITH entries AS (
    SELECT *, unnest(elements) AS entry, generate_subscripts(elements, 1) AS place
    FROM (${with_elements: catalog_responses})
)
SELECT
    catalog_response_id,
    (place - 1)::INT AS entry_pos,
    run_id,
    station_type,
    ${json_string: entry -> 'CD_ESTACAO'} AS station_code,
    ${json_string: entry -> 'SG_ESTADO'} AS state,
    ${json_string: entry -> 'DC_NOME'} AS station_name
FROM entries
