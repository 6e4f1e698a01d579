"""As-of (point-in-time) join against a timestamped log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swelter.functions.dates import DAY_SECONDS, time_slot_index
from swelter.operators.lookup import fits_broadcast
from swelter.workspace import checkpoint


def with_value_as_of(
    df: DataFrame,
    timestamp_col: str,
    log: DataFrame,
    *,
    logged_at: str,
    entry_id: str,
    value: str,
    slot_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Add the ``value`` of the latest log entry at or before each row's ``timestamp_col``.

    Timestamp ties are broken by the highest ``entry_id``. Rows that predate the log get null.

    The log is converted to validity intervals, each replicated to the time slots it covers, so a
    row is compared only with the few intervals in its own slot. As a result, ``df`` is never sorted
    by time, and needs no shuffle as long as the intervals are small enough to broadcast.
    """
    entries = log.select(
        time_slot_index(F.col(logged_at), slot_seconds).alias("slot"),
        F.col(logged_at).alias("valid_from"),
        F.col(entry_id).alias("entry_id"),
        value,
    )
    intervals = checkpoint(_validity_intervals_by_slot(entries, value, slot_seconds))
    # The last interval is open-ended, so rows after the end of the log join to its last slot.
    last_slot = intervals.agg(F.max("slot")).first()[0]
    if fits_broadcast(intervals):
        intervals = F.broadcast(intervals)
    timestamp = F.col(timestamp_col)
    join_condition = (
        (
            F.least(time_slot_index(timestamp, slot_seconds), F.lit(last_slot))
            == F.col("slot")
        )
        & (F.col("valid_from") <= timestamp)
        & (F.col("valid_to").isNull() | (timestamp < F.col("valid_to")))
    )
    return df.join(intervals, join_condition, "left").drop(
        "slot", "valid_from", "valid_to"
    )


def _validity_intervals_by_slot(
    entries: DataFrame, value: str, slot_seconds: int
) -> DataFrame:
    slot_window = Window.partitionBy("slot").orderBy("valid_from")
    is_interval_start = F.lag("valid_from").over(slot_window).isNull() | ~F.col(
        value
    ).eqNullSafe(F.lag(value).over(slot_window))
    changes = (
        entries.groupBy("slot", "valid_from")
        .agg(F.max_by(value, "entry_id").alias(value))
        .withColumn("opens_period", is_interval_start)
        .where("opens_period")
        .withColumn("next_change", F.lead("valid_from").over(slot_window))
    )
    # This unpartitioned window has one row per slot, so it grows with the time range, not log size.
    next_slots = (
        entries.groupBy("slot")
        .agg(F.min("valid_from").alias("opening"))
        .select(
            "slot", F.lead("opening").over(Window.orderBy("slot")).alias("next_opening")
        )
    )
    valid_to = F.coalesce("next_change", "next_opening")
    covered_slots = F.sequence(
        "slot", F.coalesce(time_slot_index(valid_to, slot_seconds), "slot")
    )
    return changes.join(next_slots, "slot").select(
        "valid_from",
        valid_to.alias("valid_to"),
        value,
        F.explode(covered_slots).alias("slot"),
    )
