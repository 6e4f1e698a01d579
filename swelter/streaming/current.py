"""Streaming jobs that track each station's latest state without letting late records regress it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swelter.functions.heat import NOT_AVAILABLE, alert_severity
from swelter.operators.records import select_dated_heat_records
from swelter.operators.running import with_preceding_max
from swelter.operators.selection import last_per_key
from swelter.sinks.output import JobOutput
from swelter.sinks.tables import BatchLog, DeltaTable
from swelter.sources.tables import stream_stored_records
from swelter.streaming.queries import start_ordered_query, start_query, await_queries
from swelter.workspace import cached

RECORD_ORDER = ["obs_day", "sequence_no"]


def stream_latest_per_station(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None
) -> DataFrame:
    """Maintain a table of each station's latest record, by observation day and sequence number."""
    job_output = JobOutput(spark, output, "stream_latest_per_station")
    await_queries(
        start_latest_records(
            stream_stored_records(spark, data_dir), job_output, interval
        )
    )
    return latest_records_table(job_output).read()


def start_latest_records(
    records: DataFrame, output: JobOutput, interval: str | None = None
) -> StreamingQuery:
    return start_query(
        select_dated_heat_records(records),
        latest_records_table(output).add,
        output,
        interval,
    )


def latest_per_station(records: DataFrame) -> DataFrame:
    return last_per_key(records, ["station_code"], RECORD_ORDER)


def latest_records_table(output: JobOutput) -> DeltaTable:
    return output.delta_table(
        "latest_records",
        "station_code string, obs_day date, sequence_no bigint, arrived_at timestamp, "
        "heat_index double, alert string",
        combine=latest_per_station,
        sort_by=["station_code"],
    )


def stream_alert_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None
) -> DataFrame:
    """Emit a notification only for a station's first alert or a change in its alert level."""
    job_output = JobOutput(spark, output, "stream_alert_changes")
    records = stream_stored_records(spark, data_dir, whole_backlog=True)
    await_queries(start_alert_changes(records, job_output, interval))
    return notifications_log(job_output).read().drop("batch_id")


def start_alert_changes(
    records: DataFrame, output: JobOutput, interval: str | None = None
) -> StreamingQuery:
    """Start change detection, using a state table of each station's latest record with an alert.

    A per-station stateful function would process all records of a skewed station in one task.
    With a table, each batch uses regular DataFrame operations that split that station across tasks.
    """
    state = latest_records_table(output)
    log = notifications_log(output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if state.has_batch(batch_id):
            return
        with cached(
            select_dated_heat_records(batch).where(F.col("alert") != NOT_AVAILABLE)
        ) as alerts:
            changes = detect_alert_changes(
                alerts, state.read(alerts.select("station_code").distinct())
            )
            # Write output before state, so a retried batch sees its output or the previous state.
            log.append_if_any(changes, batch_id)
            state.add(alerts, batch_id)

    return start_ordered_query(records, process_batch, output, interval)


def detect_alert_changes(records: DataFrame, previous_state: DataFrame) -> DataFrame:
    """Return the records that supersede their station's latest record and change its alert."""
    state_struct = F.struct(*RECORD_ORDER, "alert")
    with_previous = with_preceding_max(
        records.withColumn("standing", state_struct),
        key="station_code",
        order=["sequence_no"],
        value="standing",
        name="previous",
        seeds=previous_state.withColumn("standing", state_struct),
    )
    alert = F.col("alert")
    previous_alert = F.col("previous.alert")
    is_current = F.col("obs_day") >= F.col("previous.obs_day")
    direction = (
        F.when(previous_alert.isNull(), "first")
        .when(alert_severity(alert) > alert_severity(previous_alert), "up")
        .otherwise("down")
    )
    changes = with_previous.where(
        previous_alert.isNull() | (is_current & (alert != previous_alert))
    )
    return changes.withColumns(
        {"previous_alert": previous_alert, "direction": direction}
    )


def notifications_log(output: JobOutput) -> BatchLog:
    return output.log(
        "notifications",
        "sequence_no bigint, station_code string, obs_day date, previous_alert string, "
        "alert string, direction string",
    )
