SELECT
    'catalog' AS stage,
    catalog_response_id AS call_id,
    run_id,
    NULL::VARCHAR AS station_code,
    http_status,
    reason
FROM (${with_elements: catalog_responses})
WHERE reason IS NOT NULL
UNION ALL
SELECT 'daily', response_id, run_id, station_code, http_status, reason
FROM (${with_first_summary: daily_responses})
WHERE reason IS NOT NULL
