"""Daily alert counts, station rankings and alert transitions by state."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swelter.functions.heat import ALERTS, NOT_AVAILABLE
from swelter.operators.series import next_day_value
from swelter.plans.history.directory import load_directory, with_state
from swelter.plans.history.station_days import select_heat_index_days, load_station_days


def state_alert_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report station counts per alert band and the most severe alert for each state and day."""
    return count_alerts(
        load_station_days(spark, data_dir), load_directory(spark, data_dir)
    )


def count_alerts(station_days: DataFrame, directory: DataFrame) -> DataFrame:
    count_cols = {label: f"n_{label.lower().replace(' ', '_')}" for label in ALERTS}
    has_index = F.col("heat_index").isNotNull()
    alerts_by_severity = [
        F.when(F.col(count_cols[label]) > 0, label) for label in reversed(ALERTS)
    ]
    return (
        with_state(station_days, directory)
        .groupBy("state", "obs_day")
        .agg(
            F.count("*").alias("station_count"),
            *(
                F.count_if(F.col("alert") == label).alias(name)
                for label, name in count_cols.items()
            ),
            F.count_if(has_index & (F.col("alert") == NOT_AVAILABLE)).alias(
                "n_band_gap"
            ),
            F.count_if(~has_index).alias("n_no_index"),
        )
        .withColumn(
            "worst_alert", F.coalesce(*alerts_by_severity, F.lit(NOT_AVAILABLE))
        )
    )


def hottest_stations(spark: SparkSession, data_dir: str, *, top: int = 10) -> DataFrame:
    """Return the ``top`` stations by heat index for each state and day."""
    return rank_stations(
        load_station_days(spark, data_dir), load_directory(spark, data_dir), top
    )


def rank_stations(station_days: DataFrame, directory: DataFrame, top: int) -> DataFrame:
    """Rank stations by corrected heat index and keep the first ``top`` per state and day.

    Each task applies the rank limit before the shuffle, which limits the cost of large states.
    """
    rank_window = Window.partitionBy("state", "obs_day").orderBy(
        F.desc("corrected_index"), "station_code"
    )
    return (
        select_heat_index_days(station_days)
        .join(
            directory.select("station_code", "state", "station_name"),
            "station_code",
            "left",
        )
        .withColumn("rank_no", F.row_number().over(rank_window))
        .where(F.col("rank_no") <= top)
        .select(
            "state",
            "obs_day",
            "rank_no",
            "station_code",
            "station_name",
            "corrected_index",
        )
    )


def alert_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-to-day alert transition probabilities for each state."""
    return compute_transition_probabilities(
        load_station_days(spark, data_dir), load_directory(spark, data_dir)
    )


def compute_transition_probabilities(
    station_days: DataFrame, directory: DataFrame
) -> DataFrame:
    transitions = (
        station_days.where(F.col("alert") != NOT_AVAILABLE)
        .withColumn("next_alert", next_day_value("alert"))
        .where(F.col("next_alert").isNotNull())
    )
    outgoing_total = F.sum("pair_count").over(Window.partitionBy("state", "alert"))
    return (
        with_state(transitions, directory)
        .groupBy("state", "alert", "next_alert")
        .agg(F.count("*").alias("pair_count"))
        .withColumn("probability", F.col("pair_count") / outgoing_total)
    )
