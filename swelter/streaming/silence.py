"""Detect stations that stop sending records.

The state is a table of sessions (``spells``): periods in which a station's inactivity never
exceeded the limit. Sessions can be merged in any order, so results do not depend on batch
boundaries or processing time, and a record that is read late fills the gap it falls into. Each
batch appends only its own sessions; inactivity gaps are computed at read time.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swelter.functions.dates import HOUR_SECONDS, seconds_between, time_slot_index
from swelter.operators.records import decode_records, is_accepted
from swelter.sinks.output import JobOutput
from swelter.sinks.tables import DeltaTable
from swelter.sources.tables import stream_stored_records
from swelter.streaming.queries import start_query, await_queries

SILENT_AFTER_HOURS = 36


def stream_silent_stations(
    spark: SparkSession,
    data_dir: str,
    *,
    silent_after_hours: int = SILENT_AFTER_HOURS,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return each gap in a station's valid records that exceeds the limit, and when it ended."""
    job_output = JobOutput(spark, output, "stream_silent_stations")
    limit = timedelta(hours=silent_after_hours)
    await_queries(
        start_silence_monitor(
            stream_stored_records(spark, data_dir), job_output, interval, limit
        )
    )
    return read_silences(job_output, limit)


def start_silence_monitor(
    records: DataFrame,
    output: JobOutput,
    interval: str | None = None,
    limit: timedelta = timedelta(hours=SILENT_AFTER_HOURS),
) -> StreamingQuery:
    limit_seconds = int(limit.total_seconds())
    sessions = _sessions_table(output, limit_seconds)

    def update_sessions(batch: DataFrame, batch_id: int) -> None:
        # No gap within a time slot can exceed the limit, so its first and last arrivals suffice.
        slots = batch.groupBy(
            "station_code", time_slot_index(F.col("arrived_at"), limit_seconds)
        ).agg(
            F.min("arrived_at").alias("first_heard_at"),
            F.max("arrived_at").alias("last_heard_at"),
        )
        sessions.add(slots, batch_id)

    # Rejected records don't count as station activity, but still advance the latest arrival time.
    station_code = F.when(is_accepted(), F.col("station_code")).alias("station_code")
    arrivals = decode_records(records).select(station_code, "arrived_at")
    return start_query(arrivals, update_sessions, output, interval)


def read_silences(
    output: JobOutput, limit: timedelta = timedelta(hours=SILENT_AFTER_HOURS)
) -> DataFrame:
    """Return the inactivity gaps as of the last batch. ``limit`` must match the monitor's limit."""
    limit_seconds = int(limit.total_seconds())
    return find_silences(_sessions_table(output, limit_seconds).read(), limit_seconds)


def join_spells(spells: DataFrame, limit_seconds: int) -> DataFrame:
    """Merge each station's sessions that overlap or are at most ``limit_seconds`` apart."""
    window = Window.partitionBy("station_code").orderBy(
        "first_heard_at", "last_heard_at"
    )
    previous_end = F.max("last_heard_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        seconds_between(previous_end, F.col("first_heard_at")) > limit_seconds
    )
    return (
        spells.withColumn("after_silence", is_new_session)
        .withColumn("spell", F.count_if("after_silence").over(window))
        .groupBy("station_code", "spell")
        .agg(
            F.min("first_heard_at").alias("first_heard_at"),
            F.max("last_heard_at").alias("last_heard_at"),
        )
        .drop("spell")
    )


def find_silences(spells: DataFrame, limit_seconds: int) -> DataFrame:
    """Return inactivity gaps after sessions. Ongoing gaps are measured up to the latest arrival."""
    window = Window.partitionBy("station_code").orderBy("first_heard_at")
    latest_arrival = spells.agg(F.max("last_heard_at")).scalar()
    gap_seconds = seconds_between(
        F.col("last_heard_at"), F.coalesce("resumed_at", latest_arrival)
    )
    return (
        spells.where(F.col("station_code").isNotNull())
        .withColumn("resumed_at", F.lead("first_heard_at").over(window))
        .withColumn("silent_hours", gap_seconds / HOUR_SECONDS)
        .where(gap_seconds > limit_seconds)
        .drop("first_heard_at")
    )


def _sessions_table(output: JobOutput, limit_seconds: int) -> DeltaTable:
    return output.delta_table(
        "spells",
        "station_code string, first_heard_at timestamp, last_heard_at timestamp",
        combine=partial(join_spells, limit_seconds=limit_seconds),
        sort_by=["station_code"],
    )
