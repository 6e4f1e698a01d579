"""Per-station extreme heat reports: heat waves, anomalies, record highs and return levels."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swelter.functions.dates import DAYS_PER_YEAR
from swelter.functions.heat import HOT_THRESHOLD
from swelter.operators.series import (
    station_window,
    aggregate_consecutive_days,
    with_percentile,
)
from swelter.plans.history.station_days import (
    STATION_DAY_KEY,
    select_heat_index_days,
    load_station_days,
)

TAIL_PERCENTILE = 90


def heat_waves(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = HOT_THRESHOLD,
    min_days: int = 3
) -> DataFrame:
    """Find each station's runs of at least ``min_days`` consecutive days above ``threshold``."""
    return find_heat_waves(load_station_days(spark, data_dir), threshold, min_days)


def find_heat_waves(
    station_days: DataFrame, threshold: float, min_days: int
) -> DataFrame:
    heat_index = F.col("corrected_index")
    hot_runs = aggregate_consecutive_days(
        station_days.where(heat_index > threshold),
        ["station_code"],
        F.max(heat_index).alias("peak_index"),
        F.min_by("obs_day", F.struct(-heat_index, "obs_day")).alias("peak_day"),
        F.sum(heat_index - threshold).alias("degree_days"),
    )
    return hot_runs.where(F.col("run_days") >= min_days).withColumnRenamed(
        "run_days", "wave_days"
    )


def heat_anomalies(
    spark: SparkSession, data_dir: str, *, min_baseline_days: int = 20
) -> DataFrame:
    """Find days above the station's 90th percentile heat index for that month of the year."""
    return find_anomalies(load_station_days(spark, data_dir), min_baseline_days)


def find_anomalies(station_days: DataFrame, min_baseline_days: int) -> DataFrame:
    group_cols = ["station_code", "month_of_year"]
    heat_index = F.col("corrected_index")
    ranked = with_percentile(
        select_heat_index_days(station_days).withColumn(
            "month_of_year", F.month("obs_day")
        ),
        group_cols,
        "corrected_index",
        TAIL_PERCENTILE,
        size="baseline_days",
        threshold="threshold_index",
    )
    return (
        ranked.withColumn(
            "normal_index", F.avg(heat_index).over(Window.partitionBy(*group_cols))
        )
        .where(
            (F.col("baseline_days") >= min_baseline_days)
            & (heat_index > F.col("threshold_index"))
        )
        .select(
            *STATION_DAY_KEY,
            heat_index,
            "baseline_days",
            "normal_index",
            "threshold_index"
        )
        .withColumn("anomaly", heat_index - F.col("normal_index"))
    )


def record_highs(
    spark: SparkSession, data_dir: str, *, min_earlier_days: int = 30
) -> DataFrame:
    """Find the days on which a station with enough history broke its own heat index record."""
    return find_record_highs(load_station_days(spark, data_dir), min_earlier_days)


def find_record_highs(station_days: DataFrame, min_earlier_days: int) -> DataFrame:
    prior_window = station_window().rowsBetween(Window.unboundedPreceding, -1)
    heat_index = F.col("corrected_index")
    previous_record = F.col("previous_record")
    return (
        select_heat_index_days(station_days)
        .withColumns(
            {
                "previous_record": F.max(heat_index).over(prior_window),
                "history": F.count("*").over(prior_window),
            }
        )
        .where(previous_record.isNull() | (heat_index > previous_record))
        .withColumn("previous_record_day", F.lag("obs_day").over(station_window()))
        .where(F.col("history") >= min_earlier_days)
        .drop("history")
    )


def heat_return_levels(
    spark: SparkSession,
    data_dir: str,
    *,
    min_days: int = 300,
    min_exceedances: int = 10
) -> DataFrame:
    """Estimate the heat index each station exceeds on average one day per year and per decade."""
    return fit_hot_tails(load_station_days(spark, data_dir), min_days, min_exceedances)


def fit_hot_tails(
    station_days: DataFrame, min_days: int, min_exceedances: int
) -> DataFrame:
    """Fit a peaks-over-threshold model, assuming exponential excesses over the 90th percentile."""
    heat_index = F.col("corrected_index")
    threshold = F.col("threshold_index")

    def return_level(years: int) -> Column:
        expected_exceedances = (
            years * DAYS_PER_YEAR * F.col("exceedances") / F.col("day_count")
        )
        return threshold + F.col("tail_scale") * F.ln(expected_exceedances)

    ranked = with_percentile(
        select_heat_index_days(station_days),
        ["station_code"],
        "corrected_index",
        TAIL_PERCENTILE,
        size="day_count",
        threshold="threshold_index",
    )
    return (
        ranked.where((F.col("day_count") >= min_days) & (heat_index > threshold))
        .groupBy("station_code", "day_count", "threshold_index")
        .agg(
            F.count("*").alias("exceedances"),
            F.avg(heat_index - threshold).alias("tail_scale"),
        )
        .where(F.col("exceedances") >= min_exceedances)
        .withColumns(
            {"level_1_year": return_level(1), "level_10_years": return_level(10)}
        )
    )
