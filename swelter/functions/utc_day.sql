make_timestamp(epoch_us($input))::DATE
