WITH snapshots AS (
    SELECT * FROM (${read_station_catalog}) JOIN ingest_runs USING (run_id)
    WHERE station_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_code, run_id ORDER BY catalog_response_id, entry_pos
    ) = 1
),
openings AS (
    SELECT *, row_number() OVER runs AS place, count(*) OVER (PARTITION BY station_code) AS total
    FROM snapshots
    WINDOW runs AS (PARTITION BY station_code ORDER BY invoked_at, run_id)
    QUALIFY place = 1
        OR state IS DISTINCT FROM lag(state) OVER runs
        OR station_name IS DISTINCT FROM lag(station_name) OVER runs
)
SELECT
    station_code,
    (row_number() OVER versions)::INT AS version_no,
    state,
    station_name,
    invoked_at AS valid_from,
    lead(invoked_at) OVER versions AS valid_to,
    coalesce(lead(place) OVER versions, total + 1) - place AS runs_seen
FROM openings
WINDOW versions AS (PARTITION BY station_code ORDER BY place)
