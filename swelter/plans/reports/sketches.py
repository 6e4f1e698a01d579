"""Approximate per-state statistics from mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.heat import HOT_THRESHOLD
from swelter.functions.quantiles import approx_percentiles
from swelter.operators.series import trailing_days_window
from swelter.plans.history.directory import load_directory, with_state
from swelter.plans.history.station_days import select_heat_index_days, load_station_days

# 2^13 HyperLogLog registers give a standard error of about 1.1%.
REGISTER_BITS = 13


def approx_heat_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate heat index percentiles by state and month of the year, to set local thresholds."""
    return compute_monthly_percentiles(
        load_station_days(spark, data_dir), load_directory(spark, data_dir)
    )


def compute_monthly_percentiles(
    station_days: DataFrame, directory: DataFrame
) -> DataFrame:
    return (
        with_state(select_heat_index_days(station_days), directory)
        .groupBy("state", F.month("obs_day").alias("month_of_year"))
        .agg(
            F.count("*").alias("station_days"),
            *approx_percentiles("corrected_index", 50, 90, 99)
        )
    )


def approx_stations_affected(
    spark: SparkSession, data_dir: str, *, period_days: int = 30
) -> DataFrame:
    """Estimate distinct reporting and hot stations per state and day over a trailing window."""
    station_days = load_station_days(spark, data_dir)
    return estimate_trailing_station_counts(
        station_days, load_directory(spark, data_dir), period_days
    )


def estimate_trailing_station_counts(
    station_days: DataFrame, directory: DataFrame, period_days: int
) -> DataFrame:
    """Build HyperLogLog sketches once per state and day, then union them over a trailing window."""
    trailing_window = trailing_days_window(period_days, "state")
    # Hash the station code first because the sketch ignores empty strings.
    station_hash = F.xxhash64("station_code")
    hot_station_hash = F.when(F.col("corrected_index") > HOT_THRESHOLD, station_hash)

    def estimate_distinct(name: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(name, True).over(trailing_window)
        ).alias(name)

    return (
        with_state(station_days, directory)
        .groupBy("state", "obs_day")
        .agg(
            F.hll_sketch_agg(station_hash, REGISTER_BITS).alias("reporting_stations"),
            F.hll_sketch_agg(hot_station_hash, REGISTER_BITS).alias("hot_stations"),
        )
        .select(
            "state",
            "obs_day",
            estimate_distinct("reporting_stations"),
            estimate_distinct("hot_stations"),
        )
    )
