WITH posts AS (
    SELECT DISTINCT *, coalesce(http_status BETWEEN 200 AND 299, false) AS ok FROM telemetry_posts
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sequence_no, ok ORDER BY posted_at, post_id) AS place
    FROM posts
)
SELECT
    ${utc_day: posted_at} AS post_day,
    count(*) AS attempts,
    count(*) FILTER (ok) AS successes,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    count(http_status) FILTER (NOT ok) AS refusals,
    count(DISTINCT sequence_no) AS record_count,
    count(sequence_no) FILTER (ok AND place > 1) AS double_deliveries,
    avg(latency_ms) FILTER (ok) AS mean_latency_ms
FROM numbered
GROUP BY post_day
