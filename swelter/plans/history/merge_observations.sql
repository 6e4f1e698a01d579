WITH newest AS (
    SELECT * FROM (${clean_observations})
    QUALIFY row_number() OVER (
        PARTITION BY station_code, obs_day ORDER BY fetched_at DESC, response_pos DESC
    ) = 1
)
SELECT station_code, obs_day, response_pos, fetched_at, temp_mean, humidity, heat_index, alert
FROM (${with_enrichment: newest})
