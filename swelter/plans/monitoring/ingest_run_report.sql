WITH catalog AS (
    SELECT run_id, count(*) AS calls, count(reason) AS failures, max(fetched_at) AS finished_at
    FROM (${with_elements: catalog_responses})
    GROUP BY run_id
),
daily AS (
    SELECT
        run_id,
        count(*) AS calls,
        count(reason) AS failures,
        count(DISTINCT station_code) FILTER (reason IS NULL) AS served,
        count(*) FILTER (request_day <> target_day) AS wrong_day,
        max(fetched_at) AS finished_at
    FROM (${with_first_summary: daily_responses}) LEFT JOIN (${previous_local_day}) USING (run_id)
    GROUP BY run_id
)
SELECT
    run_id,
    target_day,
    coalesce(catalog.calls, 0) AS catalog_calls,
    coalesce(catalog.failures, 0) AS catalog_failures,
    coalesce(daily.calls, 0) AS daily_calls,
    coalesce(daily.failures, 0) AS daily_failures,
    coalesce(served, 0) AS stations_served,
    coalesce(wrong_day, 0) AS wrong_day_calls,
    greatest(catalog.finished_at, daily.finished_at) AS finished_at
FROM catalog FULL JOIN daily USING (run_id) LEFT JOIN (${previous_local_day}) USING (run_id)
