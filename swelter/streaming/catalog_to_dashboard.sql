WITH published AS MATERIALIZED (
    SELECT value FROM (${ingest_daily_observations}) WHERE outcome = 'published'
),
decoded AS MATERIALIZED (${with_decoding: published})
SELECT
    station_code,
    obs_date,
    coalesce(reason, if(device_token IS NULL, 'unknown_station', 'delivered')) AS outcome,
    heat_index,
    if(reason IS NULL, alert, NULL) AS alert
FROM (${with_enrichment: decoded}) LEFT JOIN routes USING (station_code)
