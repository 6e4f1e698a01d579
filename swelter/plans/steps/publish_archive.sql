WITH firsts AS (${first_observation})
SELECT station_code AS partition_key, value FROM (${with_record: firsts})
