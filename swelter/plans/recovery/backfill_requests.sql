WITH calendar AS (
    SELECT
        station_code,
        unnest(generate_series(min(request_day), max(request_day), INTERVAL 1 DAY))::DATE AS day
    FROM daily_responses
    GROUP BY station_code
),
requested AS (
    SELECT station_code, request_day AS day, count(*) AS calls, bool_or(reason IS NULL) AS covered
    FROM (${with_first_summary: daily_responses})
    GROUP BY ALL
),
uncovered AS (
    SELECT *, day - (row_number() OVER (PARTITION BY station_code ORDER BY day))::INT AS run
    FROM calendar LEFT JOIN requested USING (station_code, day)
    WHERE covered IS NOT TRUE
)
SELECT
    station_code,
    min(day) AS first_day,
    max(day) AS last_day,
    count(*)::INT AS missing_days,
    coalesce(sum(calls), 0)::BIGINT AS failed_calls,
    '/estacao/diaria/' || first_day || '/' || last_day || '/' || station_code AS request_path
FROM uncovered
GROUP BY station_code, run
