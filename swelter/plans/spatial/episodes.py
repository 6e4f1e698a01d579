"""Detect dangerous heat episodes that span neighbouring stations and consecutive days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.dates import month_start
from swelter.functions.heat import DANGER_THRESHOLD
from swelter.operators.components import connected_components
from swelter.operators.neighbourhood import NeighbourGraph
from swelter.operators.series import aggregate_consecutive_days
from swelter.plans.history.station_days import load_station_days
from swelter.plans.spatial.neighbours import NEIGHBOURS, nearest_stations
from swelter.workspace import checkpoint


def regional_heat_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = DANGER_THRESHOLD,
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Group station-days above ``threshold`` that are adjacent in space or time into episodes."""
    neighbour_pairs = nearest_stations(spark, data_dir, neighbours=neighbours)
    return find_episodes(load_station_days(spark, data_dir), neighbour_pairs, threshold)


def find_episodes(
    station_days: DataFrame, neighbours: DataFrame, threshold: float
) -> DataFrame:
    """Find episodes as the connected components of overlapping heat spells.

    A spell is a run of consecutive days above ``threshold`` at one station. Using spells as nodes
    resolves temporal adjacency before the graph is built.
    """
    danger_days = station_days.where(F.col("corrected_index") > threshold)
    runs = aggregate_consecutive_days(
        danger_days, ["station_code"], F.max("corrected_index").alias("peak")
    )
    spells = checkpoint(runs.withColumn("node", F.monotonically_increasing_id()))
    components = connected_components(find_overlapping_spells(spells, neighbours))
    onset = F.min(F.struct("first_day", "station_code"))
    return (
        spells.join(components, "node", "left")
        .groupBy(F.coalesce("component", "node").alias("episode"))
        .agg(
            onset["first_day"].alias("first_day"),
            onset["station_code"].alias("lead_station"),
            F.max("last_day").alias("last_day"),
            F.sum("run_days").alias("station_days"),
            F.count_distinct("station_code").alias("station_count"),
            F.max("peak").alias("peak_index"),
        )
        .drop("episode")
    )


def find_overlapping_spells(spells: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return edges between spells at neighbouring stations that overlap by at least one day.

    The month is part of the join key, so a spell joins to at most 16 spells per neighbour per month.
    """
    months = F.sequence(
        month_start("first_day"), "last_day", F.make_ym_interval(months=F.lit(1))
    )
    spells_by_month = spells.select(
        "station_code",
        F.explode(months).alias("month"),
        F.struct("node", "first_day", "last_day").alias("own"),
    )
    neighbour_spells = NeighbourGraph(neighbours).gather(
        spells_by_month.withColumnRenamed("own", "other")
    )
    left, right = F.col("own"), F.col("other")
    return (
        spells_by_month.join(neighbour_spells, ["station_code", "month"])
        .where(
            (left["first_day"] <= right["last_day"])
            & (right["first_day"] <= left["last_day"])
        )
        .select(left["node"].alias("source"), right["node"].alias("target"))
    )
