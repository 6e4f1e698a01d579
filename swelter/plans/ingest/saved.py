"""Ingest job that replays the saved responses of any number of runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.dates import SERVICE_TIME_ZONE
from swelter.operators.asof import with_value_as_of
from swelter.operators.responses import (
    explode_catalog_outcomes,
    is_usable,
    parse_daily_responses,
    summary_column,
    summary_record,
)
from swelter.operators.stations import (
    DEFAULT_STATE,
    STATION_TYPES,
    filter_by_station_type,
    in_state,
    filter_by_stations,
)
from swelter.plans.ingest.replies import (
    read_catalog_responses,
    failed_catalog_calls_as_rejects,
)
from swelter.plans.ingest.runs import previous_local_day
from swelter.sinks.output import JobOutput, as_rejects
from swelter.sinks.record_stream import (
    NOT_WRITABLE,
    WRITABLE_STATES,
    FolderStream,
    RecordStream,
    publish_valid_records,
)
from swelter.sources.tables import read_table
from swelter.workspace import checkpoint

JOB_NAME = "ingest_daily_observations"
ENTRY_KEY = ["catalog_response_id", "entry_pos"]
CALL_KEY = ["run_id", "station_code", "target_day"]


def ingest_daily_observations(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    station_types: Sequence[str] = STATION_TYPES,
    time_zone: str = SERVICE_TIME_ZONE,
    output: str | None = None,
    stream: RecordStream | None = None,
) -> DataFrame:
    """For each run, publish the previous day's summary for every catalog entry in the state.

    Returns one row per entry with its ``outcome``. Records are published to ``stream``, by default
    a directory in the output. Failed catalog calls and unpublished stations are written to the
    rejects; records that failed only to publish keep their full payload so they can be replayed.
    """
    job = JobOutput(spark, output, JOB_NAME)
    catalogs = filter_by_station_type(
        read_catalog_responses(spark, data_dir), station_types
    )
    runs = previous_local_day(spark, data_dir, time_zone=time_zone)
    entries = explode_catalog_outcomes(catalogs)
    entries = checkpoint(entries.where((F.col("state") == state) | ~is_usable()))
    state_entries = in_state(entries, state).join(runs, "run_id", "left")
    records = checkpoint(
        join_entries_to_responses(
            state_entries,
            read_table(spark, data_dir, "daily_responses"),
            read_table(spark, data_dir, "stream_status"),
        )
    )

    records = publish_valid_records(stream or FolderStream(job), records, ENTRY_KEY)
    stage = F.when(F.col("reason") == NOT_WRITABLE, "publish").otherwise("daily")
    unpublished = as_rejects(records, stage, "source_id")
    job.rejects.append(failed_catalog_calls_as_rejects(entries).union(unpublished))

    return records.select(
        *ENTRY_KEY,
        *CALL_KEY,
        F.coalesce("reason", F.lit("published")).alias("outcome"),
        *(
            F.when(is_usable(), F.col(name)).alias(name)
            for name in ("obs_date", "temp_mean", "humidity", "value")
        ),
    )


def join_entries_to_responses(
    entries: DataFrame, responses: DataFrame, status_checks: DataFrame
) -> DataFrame:
    """Return each catalog entry with its stream record, or the ``reason`` it can't be published.

    Keeps the first response per call. Only responses for stations in ``entries`` are parsed.
    """
    responses = filter_by_stations(responses, entries)
    # Checkpoint because Spark can't apply skew join handling to an unmaterialized aggregate.
    first_response_ids = checkpoint(
        responses.withColumnRenamed("request_day", "target_day")
        .groupBy(*CALL_KEY)
        .agg(F.min("response_id").alias("response_id"))
    )
    joined = (
        entries.select(*ENTRY_KEY, *CALL_KEY)
        .join(first_response_ids, CALL_KEY, "left")
        .join(responses.drop(*CALL_KEY), "response_id", "left")
    )
    validated = reject_if_stream_unwritable(
        parse_daily_responses(joined), status_checks
    )
    reason = F.when(F.col("response_id").isNull(), "no_response").otherwise(
        F.col("reason")
    )
    return validated.select(
        *ENTRY_KEY,
        *CALL_KEY,
        F.col("response_id").alias("source_id"),
        reason.alias("reason"),
        *map(summary_column, ("obs_date", "temp_mean", "humidity")),
        summary_record().alias("value"),
    )


def reject_if_stream_unwritable(
    responses: DataFrame, status_checks: DataFrame
) -> DataFrame:
    """Reject each valid response unless the stream's status as of its fetch time was writable."""
    with_status = with_value_as_of(
        responses,
        "fetched_at",
        status_checks.withColumn("writable", F.col("status").isin(*WRITABLE_STATES)),
        logged_at="checked_at",
        entry_id="check_id",
        value="writable",
    )
    unwritable_reason = F.when(~F.col("writable").eqNullSafe(True), NOT_WRITABLE)
    return with_status.withColumn(
        "reason", F.coalesce("reason", unwritable_reason)
    ).drop("writable")
