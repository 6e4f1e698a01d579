CASE WHEN json_type($input) = 'VARCHAR' THEN ($input) ->> '$' END
