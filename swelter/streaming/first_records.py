"""Streaming jobs that deduplicate to the first record of each station and day.

``dropDuplicates`` keeps an arbitrary record within a batch and shuffles every duplicate. These jobs
keep the lowest sequence number instead, which reduces duplicates map-side. They accept arbitrarily
late records, so their state is a table of all station-days seen. The table is sorted by day, and
each batch reads only the days it needs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swelter.functions.heat import HOT_THRESHOLD, alert_label
from swelter.operators.enrich import enrich
from swelter.operators.records import (
    select_dated_heat_records,
    decode_records,
    is_accepted,
    rejected_value,
)
from swelter.operators.selection import first_per_key
from swelter.operators.stations import with_obs_day
from swelter.sinks.output import JobOutput, as_rejects
from swelter.sinks.tables import BatchLog, DeltaTable
from swelter.sources.tables import stream_stored_records
from swelter.streaming.queries import start_ordered_query, await_queries
from swelter.workspace import cached, checkpoint

HEAT_WAVE_DAYS = 3
STATION_DAY_KEY = ["station_code", "obs_day"]
_SEEN_SCHEMA = (
    "station_code string, obs_day date, sequence_no bigint, heat_index double"
)


def stream_drop_repeats(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Keep the first record of each station and day. Records without a valid date are rejected."""
    job_output = JobOutput(spark, output, "stream_drop_repeats")
    records = stream_stored_records(spark, data_dir, whole_backlog=True)
    await_queries(start_deduplication(records, job_output, interval))
    return first_records_log(job_output).read().drop("batch_id")


def start_deduplication(
    records: DataFrame, output: JobOutput, interval: str | None = None
) -> StreamingQuery:
    state = _seen_days_table(output)
    log = first_records_log(output)
    reason = F.coalesce("reason", F.when(F.col("obs_day").isNull(), "bad_date"))

    def deduplicate_batch(batch: DataFrame, batch_id: int) -> None:
        enriched = enrich(with_obs_day(decode_records(batch))).withColumn(
            "reason", reason
        )
        with cached(enriched.select(*state.columns, "reason", rejected_value())) as df:
            new_records = _deduplicate_against_state(df.where(is_accepted()), state)
            # Write output before state, so a retried batch sees its output or the previous state.
            written = log.append(
                new_records.withColumn("alert", alert_label(F.col("heat_index"))),
                batch_id,
            )
            state.add(written, batch_id)
            output.rejects.append_if_any(
                as_rejects(df, "decode", "sequence_no"), batch_id
            )

    return start_ordered_query(records, deduplicate_batch, output, interval)


def first_records_log(output: JobOutput) -> BatchLog:
    return output.log("first_records", f"{_SEEN_SCHEMA}, alert string")


def stream_heat_wave_warnings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Warn as soon as a station has three consecutive hot days, regardless of arrival order."""
    job_output = JobOutput(spark, output, "stream_heat_wave_warnings")
    records = stream_stored_records(spark, data_dir, whole_backlog=True)
    await_queries(start_heat_wave_warnings(records, job_output, interval))
    return warnings_log(job_output).read().drop("batch_id")


def start_heat_wave_warnings(
    records: DataFrame, output: JobOutput, interval: str | None = None
) -> StreamingQuery:
    """Start a query that emits each warning once, in the batch completing its three-day window."""
    state = _seen_days_table(output)
    log = warnings_log(output)
    window_end_days = F.sequence("obs_day", F.col("obs_day") + HEAT_WAVE_DAYS - 1)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(select_dated_heat_records(batch).select(*state.columns)) as df:
            new_records = checkpoint(_deduplicate_against_state(df, state))
        existing = _filter_state_near_records(
            new_records, state, HEAT_WAVE_DAYS - 1
        ).join(new_records, "station_code", "left_semi")
        warnings = (
            new_records.withColumn("is_new", F.lit(True))
            .unionByName(existing.withColumn("is_new", F.lit(False)))
            .where(F.col("heat_index") > HOT_THRESHOLD)
            .withColumn("obs_day", F.explode(window_end_days))
            .groupBy(*STATION_DAY_KEY)
            .agg(
                F.min("heat_index").alias("lowest_index"),
                F.max("sequence_no").alias("completed_by"),
                ((F.count("*") == HEAT_WAVE_DAYS) & F.bool_or("is_new")).alias(
                    "just_completed"
                ),
            )
        )
        # Write warnings before state, so a retried batch sees its warnings or the previous state.
        log.append_if_any(checkpoint(warnings.where("just_completed")), batch_id)
        state.add(new_records, batch_id)

    return start_ordered_query(records, process_batch, output, interval)


def warnings_log(output: JobOutput) -> BatchLog:
    return output.log(
        "warnings",
        "station_code string, obs_day date, lowest_index double, completed_by bigint",
    )


def _seen_days_table(output: JobOutput) -> DeltaTable:
    return output.delta_table("seen_days", _SEEN_SCHEMA, sort_by=["obs_day"])


def _deduplicate_against_state(records: DataFrame, state: DeltaTable) -> DataFrame:
    deduplicated = first_per_key(
        records.select(*state.columns), STATION_DAY_KEY, ["sequence_no"]
    )
    return deduplicated.join(
        _filter_state_near_records(records, state, 0), STATION_DAY_KEY, "left_anti"
    )


def _filter_state_near_records(
    records: DataFrame, state: DeltaTable, days: int
) -> DataFrame:
    """Return the state rows within ``days`` days of any record.

    Only distinct calendar days are collected, which bounds the size of the list on the driver.
    """
    if not state.exists():
        return state.read()
    nearby_day = F.explode(F.sequence(F.col("obs_day") - days, F.col("obs_day") + days))
    epoch_days = records.select("obs_day").distinct().select(nearby_day.alias("day"))
    epoch_days = epoch_days.agg(F.collect_set(F.unix_date("day"))).first()[0]
    filter_dates = [F.date_from_unix_date(F.lit(epoch_day)) for epoch_day in epoch_days]
    return state.read().where(F.col("obs_day").isin(filter_dates))
