"""Ingest job that publishes one day from the stored catalog and archive."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.dates import SERVICE_TIME_ZONE
from swelter.functions.numbers import finite_or_null
from swelter.functions.wire import READINGS, encode_record, summary_from_columns
from swelter.operators.stations import (
    DEFAULT_STATE,
    STATION_TYPES,
    deduplicate_observations,
    filter_by_station_type,
    in_state,
    filter_by_day,
)
from swelter.plans.ingest.runs import target_day
from swelter.sinks.output import JobOutput
from swelter.sinks.record_stream import FolderStream, RecordStream, publish_or_raise
from swelter.sources.tables import read_table
from swelter.workspace import checkpoint

# Local midnight after 2024-01-15. A scheduler passes the time of each run instead.
DEFAULT_RUN_TIME = datetime(2024, 1, 16, 3, tzinfo=timezone.utc)


def ingest_stored_day(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    state: str = DEFAULT_STATE,
    station_types: Sequence[str] = STATION_TYPES,
    time_zone: str = SERVICE_TIME_ZONE,
    output: str | None = None,
    stream: RecordStream | None = None,
) -> DataFrame:
    """Publish the first stored summary of the day before ``run_time`` per station in the state."""
    stations = in_state(
        filter_by_station_type(read_table(spark, data_dir, "stations"), station_types),
        state,
    )
    observations = read_table(spark, data_dir, "observations")
    records = build_records_for_day(
        stations, observations, target_day(run_time, time_zone)
    )
    job = JobOutput(spark, output, "ingest_stored_day")
    stream_records = records.select(
        F.col("catalog_pos").alias("source_id"), "station_code", "value"
    )
    publish_or_raise(stream or FolderStream(job), stream_records, job)
    return records


def build_records_for_day(
    stations: DataFrame, observations: DataFrame, day: Column
) -> DataFrame:
    """Build one record per catalog entry whose station has a summary for ``day``."""
    # Checkpoint so the archive is read once and Spark can split skewed station keys in the join.
    summaries = checkpoint(deduplicate_observations(filter_by_day(observations, day)))
    joined = stations.select("catalog_pos", "station_code").join(
        summaries, "station_code"
    )
    return with_stream_record(joined).select(
        "catalog_pos", "station_code", "station_name", "obs_date", *READINGS, "value"
    )


def with_stream_record(observations: DataFrame) -> DataFrame:
    """Add each observation's stream record. JSON has no NaN or infinity, so these become null."""
    sanitized = observations.withColumns(
        {name: finite_or_null(F.col(name)) for name in READINGS}
    )
    return sanitized.withColumn(
        "value", encode_record(F.col("station_code"), summary_from_columns())
    )
