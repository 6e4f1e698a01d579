WITH requests AS (
    SELECT
        sequence_no,
        station_code,
        alert,
        count(DISTINCT post_id) AS attempts,
        max(posted_at) AS last_posted_at,
        first(http_status ORDER BY posted_at DESC, post_id DESC) AS last_status,
        count(*) FILTER (http_status BETWEEN 200 AND 299) > 0 AS confirmed
    FROM (${accepted_records})
    JOIN routes USING (station_code)
    LEFT JOIN telemetry_posts USING (sequence_no)
    GROUP BY sequence_no, station_code, alert
)
SELECT
    * EXCLUDE (confirmed),
    bool_or(confirmed) OVER (PARTITION BY station_code ORDER BY sequence_no DESC) AS overtaken
FROM requests
QUALIFY NOT confirmed
