"""Producer steps, from reading the station catalogs to publishing stream records."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.wire import SUMMARY_FIELDS
from swelter.operators.responses import is_usable, summary_record
from swelter.operators.stations import (
    DEFAULT_STATE,
    STATION_TYPES,
    deduplicate_observations,
    filter_by_station_type,
    in_state,
    filter_by_stations,
    filter_by_day,
)
from swelter.plans.ingest.replies import daily_replies
from swelter.plans.ingest.runs import target_day
from swelter.plans.ingest.saved import reject_if_stream_unwritable
from swelter.plans.ingest.stored import DEFAULT_RUN_TIME, with_stream_record
from swelter.sinks.output import JobOutput, as_rejects
from swelter.sinks.record_stream import (
    FolderStream,
    RecordStream,
    publish_valid_records,
)
from swelter.sources.tables import read_table
from swelter.workspace import checkpoint

ENTRY_COLUMNS = ("catalog_pos", "station_code", "station_type", "state")
SUMMARY_COLUMNS = ("response_pos", "station_code", *SUMMARY_FIELDS)


def union_station_catalogs(
    spark: SparkSession, data_dir: str, *, station_types: Sequence[str] = STATION_TYPES
) -> DataFrame:
    """Return the union of the given catalogs; a station listed in two of them appears twice."""
    return filter_by_station_type(
        read_table(spark, data_dir, "stations"), station_types
    ).select(*ENTRY_COLUMNS)


def filter_state(
    spark: SparkSession, data_dir: str, *, state: str = DEFAULT_STATE
) -> DataFrame:
    """Return the catalog entries that match ``state`` exactly."""
    return in_state(read_table(spark, data_dir, "stations"), state).select(
        *ENTRY_COLUMNS
    )


def project_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each stored observation to its IDs and the six summary fields of a stream record."""
    return read_table(spark, data_dir, "observations").select(*SUMMARY_COLUMNS)


def filter_observation_day(
    spark: SparkSession, data_dir: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return all stored summaries for the target day of a run at ``run_time``."""
    return filter_by_day(project_observation(spark, data_dir), target_day(run_time))


def first_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate summaries by station and date, keeping the first one received."""
    return deduplicate_observations(project_observation(spark, data_dir)).select(
        *SUMMARY_COLUMNS
    )


def join_station_observations(
    spark: SparkSession, data_dir: str, *, state: str = DEFAULT_STATE
) -> DataFrame:
    """Join the state's catalog entries to their stations' deduplicated summaries for all dates."""
    stations = filter_state(spark, data_dir, state=state)
    observations = filter_by_stations(project_observation(spark, data_dir), stations)
    joined = stations.join(deduplicate_observations(observations), "station_code")
    return joined.select("catalog_pos", *SUMMARY_COLUMNS)


def encode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each stored observation as a stream record, without publishing it."""
    records = with_stream_record(project_observation(spark, data_dir))
    return records.select("response_pos", "station_code", "value")


def publish_archive(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the archive's deduplicated summaries to a folder stream, to seed a new consumer."""
    stream = FolderStream(JobOutput(spark, output, "publish_archive"))
    records = with_stream_record(first_observation(spark, data_dir))
    stream.publish(records.withColumnRenamed("response_pos", "source_id"))
    return stream.read().select("partition_key", "value")


def publish_when_writable(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stream: RecordStream | None = None,
) -> DataFrame:
    """Publish usable saved responses received while the stream was writable; reject the rest."""
    usable_responses = daily_replies(spark, data_dir).where(is_usable())
    records = checkpoint(
        reject_if_stream_unwritable(
            usable_responses, read_table(spark, data_dir, "stream_status")
        ).select(
            F.col("response_id").alias("source_id"),
            "station_code",
            summary_record().alias("value"),
            "reason",
        )
    )
    job_output = JobOutput(spark, output, "publish_when_writable")
    results = publish_valid_records(
        stream or FolderStream(job_output), records, ["source_id"]
    )
    job_output.rejects.append(as_rejects(results, "publish", "source_id"))
    return results.withColumnRenamed("source_id", "response_id")
