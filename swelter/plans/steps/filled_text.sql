if(json_exists(fields, $input), coalesce((${shortest_json: fields -> $input}) ->> '$', 'N/A'), NULL)
