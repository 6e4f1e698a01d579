-- The same JSON value, with a whole number such as 17.0 spelled 17.
regexp_replace(($input)::VARCHAR, '^(-?[0-9]+)\.0$', '\1')::JSON
