WITH catalogued AS (
    SELECT station_code, count(*) FILTER (state = 'PE') > 0 AS in_state
    FROM stations
    WHERE station_code IS NOT NULL
    GROUP BY station_code
),
routed AS (
    SELECT station_code, count(*) OVER (PARTITION BY device_token) > 1 AS shared FROM routes
),
traffic AS (
    SELECT station_code, count(*) AS records, max(arrived_at) AS last_arrived_at
    FROM (${accepted_records})
    GROUP BY station_code
)
SELECT
    station_code,
    catalogued.in_state IS NOT NULL AS in_catalog,
    catalogued.in_state IS TRUE AS in_state,
    shared IS NOT NULL AS has_route,
    shared IS TRUE AS token_shared,
    coalesce(records, 0) AS record_count,
    last_arrived_at
FROM catalogued FULL JOIN routed USING (station_code) FULL JOIN traffic USING (station_code)
