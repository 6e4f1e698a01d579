"""The input tables. Each is a Parquet file or folder named ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "stations": (
        "catalog_pos bigint, station_code string, station_type string, state string, "
        "station_name string, latitude double, longitude double, altitude_m double"
    ),
    "observations": (
        "response_pos bigint, station_code string, station_name string, obs_date string, "
        "temp_mean double, temp_min double, temp_max double, humidity double, fetched_at timestamp"
    ),
    "ingest_runs": "run_id bigint, invoked_at timestamp",
    "catalog_responses": (
        "catalog_response_id bigint, run_id bigint, station_type string, fetched_at timestamp, "
        "http_status int, body string"
    ),
    "daily_responses": (
        "response_id bigint, run_id bigint, station_code string, request_day date, "
        "fetched_at timestamp, http_status int, body string"
    ),
    "stream_status": "check_id bigint, checked_at timestamp, status string",
    "stream_records": (
        "sequence_no bigint, shard_id string, partition_key string, arrived_at timestamp, "
        "value string"
    ),
    "routes": "station_code string, device_token string",
    "device_outages": (
        "outage_id bigint, device_token string, started_at timestamp, ended_at timestamp, "
        "http_status int"
    ),
    "telemetry_posts": (
        "post_id bigint, sequence_no bigint, posted_at timestamp, http_status int, latency_ms int"
    ),
}

# Maximum bytes of Parquet per core that one micro-batch reads from a backlog.
BATCH_BYTES_PER_CORE = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    # Another job's batch log has a folder per batch, which partition discovery adds as a column.
    return df.drop("batch_id")


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    whole_backlog: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under ``path``.

    By default, a backlog is processed in micro-batches sized to the cluster. File order may differ
    from record order, so order-sensitive jobs should set ``whole_backlog`` and split the batch by
    sequence number themselves. Jobs whose files are independent of each other can set
    ``files_per_batch`` instead.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif not whole_backlog:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE)
    return reader.parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, *, whole_backlog: bool = False
) -> DataFrame:
    # The file source rejects a plain file path, but accepts a glob matching a file or a folder.
    pattern = f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
    return stream_folder(spark, pattern, SCHEMAS[name], whole_backlog=whole_backlog)


def stream_stored_records(
    spark: SparkSession, data_dir: str, *, whole_backlog: bool = False
) -> DataFrame:
    return stream_table(spark, data_dir, "stream_records", whole_backlog=whole_backlog)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"
