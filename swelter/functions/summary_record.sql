json_object(station_code, json_object(
    'TEMP_MED', ${shortest_json: $input -> 'TEMP_MED'},
    'TEMP_MIN', ${shortest_json: $input -> 'TEMP_MIN'},
    'TEMP_MAX', ${shortest_json: $input -> 'TEMP_MAX'},
    'UMID_MED', ${shortest_json: $input -> 'UMID_MED'},
    'DT_MEDICAO', $input -> 'DT_MEDICAO',
    'DC_NOME', $input -> 'DC_NOME'
))::VARCHAR
