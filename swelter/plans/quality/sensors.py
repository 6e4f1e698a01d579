"""Detection of stuck sensors and of level shifts relative to the state average."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swelter.functions.wire import READINGS
from swelter.operators.enrich import measured_mean
from swelter.operators.series import (
    station_window,
    aggregate_consecutive_days,
    previous_day_value,
)
from swelter.plans.history.directory import load_directory, with_state
from swelter.plans.history.station_days import (
    STATION_DAY_KEY,
    load_station_days,
    select_measured_days,
)


def stuck_sensors(
    spark: SparkSession, data_dir: str, *, min_days: int = 5
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days with an identical sensor reading."""
    return find_stuck_runs(load_station_days(spark, data_dir), min_days)


def find_stuck_runs(station_days: DataFrame, min_days: int) -> DataFrame:
    """Find runs of identical readings on consecutive days.

    All four readings are compared in one window, and only values that repeat the previous day's
    are grouped.
    """
    if min_days < 2:
        raise ValueError("a sensor needs at least two days to be stuck")
    repeat_cols = [
        F.when(F.col(name) == previous_day_value(name), F.col(name)).alias(name)
        for name in READINGS
    ]
    repeats = (
        station_days.withColumn("temp_mean", measured_mean())
        .select(*STATION_DAY_KEY, *repeat_cols)
        .unpivot(STATION_DAY_KEY, list(READINGS), "reading", "value")
        .where(F.col("value").isNotNull())
    )
    runs = aggregate_consecutive_days(
        repeats, ["station_code", "reading"], F.max("value").alias("stuck_value")
    )
    # The day before the first repeat belongs to the run too.
    return runs.withColumns(
        {"first_day": F.date_sub("first_day", 1), "run_days": F.col("run_days") + 1}
    ).where(F.col("run_days") >= min_days)


def sensor_level_shifts(
    spark: SparkSession, data_dir: str, *, min_days: int = 30, min_shift: float = 1.0
) -> DataFrame:
    """Find the day a station's temperature shifted persistently relative to its state average."""
    deviations = compute_state_deviations(
        load_station_days(spark, data_dir), load_directory(spark, data_dir)
    )
    return find_change_points(deviations, min_days).where(F.abs("shift") >= min_shift)


def compute_state_deviations(
    station_days: DataFrame, directory: DataFrame, min_stations: int = 3
) -> DataFrame:
    """Subtract the state's daily average from each station's measured mean temperature."""
    measured = with_state(select_measured_days(station_days), directory).where(
        F.col("state").isNotNull()
    )
    state_means = (
        measured.groupBy("state", "obs_day")
        .agg(F.avg("temp_mean").alias("state_mean"), F.count("*").alias("stations"))
        .where(F.col("stations") >= min_stations)
    )
    return measured.join(state_means, ["state", "obs_day"]).select(
        *STATION_DAY_KEY, (F.col("temp_mean") - F.col("state_mean")).alias("departure")
    )


def find_change_points(deviations: DataFrame, min_days: int) -> DataFrame:
    """Find the split of each station's series whose two segment means explain the most variance.

    Running sums give the means on both sides of every candidate split in one pass.
    """
    preceding_window = station_window().rowsBetween(Window.unboundedPreceding, -1)
    full_window = station_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    days_before = F.col("days_before")
    days_after = F.col("days_after")
    shift = F.col("shift")
    count = F.count("departure")
    total = F.sum("departure")
    splits = (
        deviations.select(
            "station_code",
            F.col("obs_day").alias("shift_day"),
            count.over(preceding_window).alias("days_before"),
            (count.over(full_window) - count.over(preceding_window)).alias(
                "days_after"
            ),
            total.over(preceding_window).alias("sum_before"),
            (total.over(full_window) - total.over(preceding_window)).alias("sum_after"),
        )
        .where((days_before >= min_days) & (days_after >= min_days))
        .withColumn(
            "shift", F.col("sum_after") / days_after - F.col("sum_before") / days_before
        )
    )
    rank_window = Window.partitionBy("station_code").orderBy(
        (days_before * days_after * shift * shift).desc(), "shift_day"
    )
    return (
        splits.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") == 1)
        .select(
            "station_code",
            "shift_day",
            days_before.cast("int"),
            days_after.cast("int"),
            shift,
        )
    )
