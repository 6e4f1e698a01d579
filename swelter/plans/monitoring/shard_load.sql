WITH records AS (
    SELECT *, ${hour_start: arrived_at} AS hour_start FROM stream_records
),
counted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY shard_id, date_trunc('second', arrived_at)) AS in_second,
        count(*) OVER (PARTITION BY shard_id, hour_start, partition_key) AS with_key
    FROM records
)
SELECT
    shard_id,
    hour_start,
    count(*) AS record_count,
    sum(strlen(value))::BIGINT AS payload_bytes,
    max(in_second) AS peak_per_second,
    first(partition_key ORDER BY with_key DESC, partition_key) AS top_key,
    max(with_key) AS top_key_records
FROM counted
GROUP BY shard_id, hour_start
