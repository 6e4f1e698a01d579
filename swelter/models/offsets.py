"""Estimate each station's heat index offset relative to its state.

A plain average would be biased for a station that only reported in summer. Instead, each heat index
is decomposed into a state-day level and a station offset, fitted by alternating least squares.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.operators.lookup import BROADCAST_LIMIT_BYTES, fits_broadcast
from swelter.plans.history.directory import load_directory, with_state
from swelter.plans.history.station_days import select_heat_index_days, load_station_days
from swelter.workspace import cached, checkpoint

STATE_DAY = ["state", "obs_day"]


def station_heat_offsets(
    spark: SparkSession, data_dir: str, *, sweeps: int = 10
) -> DataFrame:
    """Return each station's offset from its state in °C, controlling for its reporting period."""
    station_days = load_station_days(spark, data_dir)
    return estimate_offsets(station_days, load_directory(spark, data_dir), sweeps)


def estimate_offsets(
    station_days: DataFrame,
    directory: DataFrame,
    sweeps: int,
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Starting from zero offsets, refit the levels and then the offsets ``sweeps`` times.

    The station-days are partitioned by station once and cached for reuse. Each sweep joins them to
    the levels, using a broadcast join if their measured size allows and a shuffle join otherwise.
    """
    days_with_state = with_state(select_heat_index_days(station_days), directory).where(
        F.col("state").isNotNull()
    )
    with cached(
        checkpoint(days_with_state).repartition("station_code")
    ) as partitioned_days:
        levels = _fit_levels(partitioned_days.withColumn("heat_offset", F.lit(0.0)))
        join_strategy = (
            "broadcast" if fits_broadcast(levels, broadcast_limit_bytes) else "merge"
        )
        for _ in range(sweeps - 1):
            offsets = _fit_offsets(partitioned_days, levels.hint(join_strategy)).drop(
                "state"
            )
            levels = _fit_levels(
                partitioned_days.join(offsets.hint("shuffle_hash"), "station_code")
            )
        return checkpoint(_fit_offsets(partitioned_days, levels.hint(join_strategy)))


def _fit_offsets(station_days: DataFrame, levels: DataFrame) -> DataFrame:
    return (
        station_days.join(levels, STATE_DAY)
        .groupBy("station_code", "state")
        .agg(
            F.count("*").alias("day_count"),
            F.avg(F.col("corrected_index") - F.col("level")).alias("heat_offset"),
        )
    )


def _fit_levels(station_days: DataFrame) -> DataFrame:
    """Estimate the level of each state-day that has at least two stations to compare."""
    return checkpoint(
        station_days.groupBy(*STATE_DAY)
        .agg(
            F.avg(F.col("corrected_index") - F.col("heat_offset")).alias("level"),
            F.count("*").alias("stations"),
        )
        .where(F.col("stations") >= 2)
        .drop("stations")
    )
