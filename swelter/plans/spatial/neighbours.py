"""Nearest-neighbour search for stations, with humidity imputation and outlier detection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.heat import heat_index_fahrenheit, to_celsius, to_fahrenheit
from swelter.functions.numbers import clamp
from swelter.operators.nearest import find_nearest_neighbours
from swelter.operators.neighbourhood import NeighbourGraph
from swelter.operators.series import previous_day_value
from swelter.plans.history.directory import load_directory, filter_geolocated_stations
from swelter.plans.history.station_days import (
    STATION_DAY_KEY,
    load_station_days,
    select_measured_days,
)
from swelter.workspace import checkpoint

NEIGHBOURS = 5
# Lower bound on donor distance, so that a very close station doesn't dominate the weights.
MIN_DONOR_KM = 1.0


def nearest_stations(
    spark: SparkSession, data_dir: str, *, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Find the exact nearest neighbours of each geolocated station, with no distance limit."""
    return find_nearest_neighbours(
        filter_geolocated_stations(load_directory(spark, data_dir)), neighbours
    )


def fill_humidity_from_neighbours(
    spark: SparkSession, data_dir: str, *, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Estimate humidity and heat index for days with only a temperature, from nearby stations."""
    neighbour_pairs = nearest_stations(spark, data_dir, neighbours=neighbours)
    return estimate_humidity(load_station_days(spark, data_dir), neighbour_pairs)


def estimate_humidity(station_days: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Impute humidity from neighbours' same-day values, weighted by inverse squared distance."""
    station_days = checkpoint(
        station_days.select(
            *STATION_DAY_KEY, "temp_mean", F.col("humidity").alias("value")
        )
    )
    has_humidity = F.col("value").isNotNull()
    missing_humidity = station_days.where(
        ~has_humidity & F.col("temp_mean").isNotNull()
    ).drop("value")
    humidity_estimate = F.col("humidity_estimate")
    heat_index_f = heat_index_fahrenheit(
        F.col("temp_f"), humidity_estimate, corrected=True
    )
    return (
        NeighbourGraph(neighbours)
        .with_same_day_values(missing_humidity, station_days.where(has_humidity))
        .select(
            *STATION_DAY_KEY,
            "temp_mean",
            F.size("nearby").alias("donor_count"),
            _weighted_mean(F.col("nearby")).alias("humidity_estimate"),
            to_fahrenheit(F.col("temp_mean")).alias("temp_f"),
        )
        .withColumn("index_estimate", to_celsius(heat_index_f))
        .drop("temp_f")
    )


def neighbour_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    neighbours: int = NEIGHBOURS,
    tolerance: float = 5.0
) -> DataFrame:
    """Find likely sensor faults: daily temperature changes that deviate from nearby stations'."""
    neighbour_pairs = nearest_stations(spark, data_dir, neighbours=neighbours)
    return find_isolated_jumps(
        load_station_days(spark, data_dir), neighbour_pairs, tolerance
    )


def find_isolated_jumps(
    station_days: DataFrame, neighbours: DataFrame, tolerance: float
) -> DataFrame:
    """Compare each temperature change with the lower median of at least two neighbours' changes."""
    temp_changes = checkpoint(
        select_measured_days(station_days)
        .select(
            *STATION_DAY_KEY,
            (F.col("temp_mean") - previous_day_value("temp_mean")).alias("value"),
        )
        .where(F.col("value").isNotNull())
    )
    neighbour_count = F.size("nearby")
    median_change = F.get("nearby", ((neighbour_count - 1) / 2).cast("int"))["value"]
    return (
        NeighbourGraph(neighbours)
        .with_same_day_values(temp_changes, temp_changes)
        .where(
            (neighbour_count >= 2) & (F.abs(F.col("value") - median_change) > tolerance)
        )
        .select(
            *STATION_DAY_KEY,
            F.col("value").alias("own_change"),
            median_change.alias("neighbour_change"),
            neighbour_count.alias("neighbour_count"),
        )
    )


def _weighted_mean(donors: Column) -> Column:
    def weighted_sum(value_fn) -> Column:
        def accumulate(acc: Column, donor: Column) -> Column:
            distance = F.greatest(donor["distance_km"], F.lit(MIN_DONOR_KM))
            return acc + value_fn(donor) / (distance * distance)

        return F.aggregate(donors, F.lit(0.0), accumulate)

    mean = F.try_divide(
        weighted_sum(lambda donor: donor["value"]), weighted_sum(lambda _: 1.0)
    )
    # Clamp so that rounding error can't push a mean of equal values across a formula threshold.
    return clamp(mean, F.array_min(donors["value"]), F.array_max(donors["value"]))
