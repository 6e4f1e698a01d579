if(json_type($input) = 'VARCHAR', to_json(replace(($input) ->> '$', ',', '.')), $input)
