WITH firsts AS (
    SELECT * FROM (${clean_observations})
    QUALIFY row_number() OVER (PARTITION BY station_code, obs_day ORDER BY response_pos) = 1
),
enriched AS MATERIALIZED (${with_enrichment: firsts})
SELECT
    station_code, obs_day, station_name, temp_mean, temp_min, temp_max, humidity,
    imputed, heat_index, alert, corrected_index
FROM enriched
