"""Windowed streaming aggregations by arrival hour and by observation period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swelter.functions.dates import month_start, utc_day
from swelter.operators.enrich import enrich
from swelter.operators.lookup import join_lookup_table
from swelter.operators.records import (
    select_dated_heat_records,
    decode_records,
    is_accepted,
)
from swelter.operators.selection import last_per_key
from swelter.plans.history.directory import load_directory
from swelter.sinks.output import JobOutput
from swelter.sinks.tables import BatchLog, VersionedTable
from swelter.sources.tables import stream_stored_records
from swelter.streaming.queries import start_query, start_stateful_query, await_queries
from swelter.workspace import cached

PERIOD_DAYS = 3
ALLOWED_LATENESS_DAYS = 7


def stream_hourly_alert_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count incoming records by arrival hour, state and alert, including the hour in progress."""
    job_output = JobOutput(spark, output, "stream_hourly_alert_counts")
    records = stream_stored_records(spark, data_dir)
    directory = load_directory(spark, data_dir)
    await_queries(start_hourly_counts(records, directory, job_output, interval))
    return hourly_counts_table(job_output).read().drop("arrival_month")


def start_hourly_counts(
    records: DataFrame,
    directory: DataFrame,
    output: JobOutput,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate in Spark's state store and upsert the hours that changed.

    The store holds only a few rows per hour. There is no watermark, so late records always count.
    """
    table = hourly_counts_table(output)
    accepted = enrich(decode_records(records).where(is_accepted()))
    station_states = directory.select("station_code", "state")
    counts = (
        join_lookup_table(
            accepted, station_states, "station_code", spread_by="sequence_no"
        )
        .groupBy(F.window("arrived_at", "1 hour"), "state", "alert")
        .agg(
            F.count("*").alias("record_count"),
            F.max("heat_index").alias("max_heat_index"),
        )
        .select(F.col("window.start").alias("hour_start"), "*")
        .drop("window")
        .withColumn("arrival_month", month_start(utc_day(F.col("hour_start"))))
    )

    def get_latest_counts(versions: DataFrame) -> DataFrame:
        return last_per_key(
            versions, ["hour_start", "state", "alert"], ["record_count"]
        )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, get_latest_counts, batch_id)

    return start_stateful_query(counts, merge_batch, output, interval)


def hourly_counts_table(output: JobOutput) -> VersionedTable:
    return output.table(
        "hourly_counts",
        partition_by="arrival_month",
        schema=(
            "hour_start timestamp, state string, alert string, record_count bigint, "
            "max_heat_index double, arrival_month date"
        ),
    )


def stream_three_day_peak(
    spark: SparkSession,
    data_dir: str,
    *,
    allowed_days_late: int = ALLOWED_LATENESS_DAYS,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Compute each station's peak heat index over sliding three-day windows of observation time."""
    job_output = JobOutput(spark, output, "stream_three_day_peak")
    records = stream_stored_records(spark, data_dir)
    await_queries(start_period_peaks(records, job_output, interval, allowed_days_late))
    return period_peaks_table(job_output).read().drop("period_week")


def start_period_peaks(
    records: DataFrame,
    output: JobOutput,
    interval: str | None = None,
    allowed_days_late: int = ALLOWED_LATENESS_DAYS,
) -> StreamingQuery:
    """Merge each batch into the period aggregates; records that are too late go to a separate log.

    Lateness is based on each record's own arrival time. With a watermark, one station reporting
    future dates would make all other stations late, and records would be dropped silently. Only
    open weekly partitions are rewritten, so the cost per batch doesn't grow with the history.
    """
    table = period_peaks_table(output)
    late_log = late_records_log(output)
    is_too_late = (
        F.datediff(utc_day(F.col("arrived_at")), "obs_day") > allowed_days_late
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            late_log.append(batch.where(is_too_late), batch_id)
            table.merge(
                _explode_periods(batch.where(~is_too_late)),
                _aggregate_periods,
                batch_id,
            )

    heat_records = select_dated_heat_records(records).where(
        F.col("heat_index").isNotNull()
    )
    return start_query(heat_records, merge_batch, output, interval)


def period_peaks_table(output: JobOutput) -> VersionedTable:
    return output.table(
        "period_peaks",
        partition_by="period_week",
        schema=(
            "station_code string, period_start date, period_week date, record_count bigint, "
            "peak_index double"
        ),
    )


def late_records_log(output: JobOutput) -> BatchLog:
    return output.log(
        "late_records",
        "sequence_no bigint, station_code string, obs_day date, arrived_at timestamp, "
        "heat_index double",
    )


def _explode_periods(records: DataFrame) -> DataFrame:
    period_starts = F.sequence(F.date_sub("obs_day", PERIOD_DAYS - 1), "obs_day")
    return records.select(
        "station_code",
        F.explode(period_starts).alias("period_start"),
        F.lit(1).alias("record_count"),
        F.col("heat_index").alias("peak_index"),
    ).withColumn("period_week", F.trunc("period_start", "week"))


def _aggregate_periods(parts: DataFrame) -> DataFrame:
    return parts.groupBy("station_code", "period_start", "period_week").agg(
        F.sum("record_count").alias("record_count"),
        F.max("peak_index").alias("peak_index"),
    )
