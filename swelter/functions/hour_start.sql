$input - to_microseconds((epoch_us($input) % 3600000000 + 3600000000) % 3600000000)
