CASE WHEN isfinite($input) THEN printf('%.2f', $input)::DOUBLE END
