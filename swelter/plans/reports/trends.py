"""Heat trend reports: monthly rollups, rolling windows and year-over-year comparisons."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swelter.functions.heat import DANGER_THRESHOLD, HOT_THRESHOLD
from swelter.operators.series import trailing_days_window
from swelter.plans.history.directory import load_directory, with_state
from swelter.plans.history.station_days import (
    STATION_DAY_KEY,
    select_heat_index_days,
    load_station_days,
    with_month,
)


def monthly_heat_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly heat statistics per station, state and network, labelled by ``grain``."""
    return roll_up_months(
        load_station_days(spark, data_dir), load_directory(spark, data_dir)
    )


def roll_up_months(station_days: DataFrame, directory: DataFrame) -> DataFrame:
    """Pre-aggregate by station and month so the join and rollup process about 1/30 of the rows."""
    heat_index = F.col("corrected_index")
    station_months = (
        with_month(select_heat_index_days(station_days))
        .groupBy("station_code", "obs_month")
        .agg(
            F.count("*").alias("days"),
            F.sum(heat_index).alias("index_sum"),
            F.max(heat_index).alias("max_index"),
            F.count_if(heat_index > HOT_THRESHOLD).alias("hot_days"),
            F.count_if(heat_index > DANGER_THRESHOLD).alias("danger_days"),
        )
    )
    group_cols = ["obs_month", "state", "station_code"]
    grain = (
        F.when(F.grouping("state") == 1, "network")
        .when(F.grouping("station_code") == 1, "state")
        .otherwise("station")
    )
    measures = {
        "station_days": F.sum("days"),
        "station_count": F.count("*"),
        "mean_index": F.sum("index_sum") / F.sum("days"),
        "max_index": F.max("max_index"),
        "hot_days": F.sum("hot_days"),
        "danger_days": F.sum("danger_days"),
    }
    return (
        with_state(station_months, directory)
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            grain.alias("grain"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("grain", *group_cols, *measures)
    )


def rolling_heat_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heat statistics per station and day over the trailing 7 and 30 calendar days."""
    return compute_trailing_heat_load(load_station_days(spark, data_dir))


def compute_trailing_heat_load(station_days: DataFrame) -> DataFrame:
    heat_index = F.col("corrected_index")
    window_7d = trailing_days_window(7)
    window_30d = trailing_days_window(30)
    return station_days.withColumn(
        "excess", F.greatest(heat_index - HOT_THRESHOLD, F.lit(0.0))
    ).select(
        *STATION_DAY_KEY,
        F.count(heat_index).over(window_7d).cast("int").alias("days_7"),
        F.avg(heat_index).over(window_7d).alias("mean_7"),
        F.count(heat_index).over(window_30d).cast("int").alias("days_30"),
        F.max(heat_index).over(window_30d).alias("max_30"),
        F.sum("excess").over(window_30d).alias("degree_days_30"),
    )


def year_over_year_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's monthly heat with the prior year, using the same stations and days."""
    return compare_years(
        load_station_days(spark, data_dir), load_directory(spark, data_dir)
    )


def compare_years(station_days: DataFrame, directory: DataFrame) -> DataFrame:
    """Pair each station-day with its prior-year value via ``lag``; aggregate by state and month."""
    same_day_window = Window.partitionBy("station_code", "month_and_day").orderBy(
        "obs_day"
    )
    has_prior_year = (
        F.year(F.lag("obs_day").over(same_day_window)) == F.year("obs_day") - 1
    )
    heat_index = F.col("corrected_index")
    prior_index = F.col("prior_index")
    paired_days = (
        select_heat_index_days(station_days)
        .withColumn("month_and_day", F.month("obs_day") * 100 + F.dayofmonth("obs_day"))
        .withColumn(
            "prior_index",
            F.when(has_prior_year, F.lag(heat_index).over(same_day_window)),
        )
        .where(prior_index.isNotNull())
    )
    station_months = (
        with_month(paired_days)
        .groupBy("station_code", "obs_month")
        .agg(
            F.count("*").alias("pairs"),
            F.sum(heat_index).alias("index_sum"),
            F.sum(prior_index).alias("prior_sum"),
            F.count_if(heat_index > HOT_THRESHOLD).alias("hot_days"),
            F.count_if(prior_index > HOT_THRESHOLD).alias("prior_hot_days"),
        )
    )
    return (
        with_state(station_months, directory)
        .groupBy("state", "obs_month")
        .agg(
            F.sum("pairs").alias("pair_count"),
            F.count("*").alias("station_count"),
            (F.sum("index_sum") / F.sum("pairs")).alias("mean_index"),
            (F.sum("prior_sum") / F.sum("pairs")).alias("prior_mean_index"),
            F.sum("hot_days").alias("hot_days"),
            F.sum("prior_hot_days").alias("prior_hot_days"),
        )
    )
