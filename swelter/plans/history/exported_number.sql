coalesce(regexp_replace(printf('%.2f', $input), '^-0\.00$', '0.00'), 'N/A')
