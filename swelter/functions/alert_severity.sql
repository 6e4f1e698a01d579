list_position(['NORMAL', 'CAUTELA', 'CAUTELA EXTREMA', 'PERIGO', 'PERIGO EXTREMO'], $input)
