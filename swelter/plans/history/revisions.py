"""Upsert observations into a station-day table, keeping the latest version of each summary."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swelter.functions.wire import READINGS
from swelter.operators.enrich import clean_readings, enrich
from swelter.operators.selection import last_per_key, pre_aggregate_skewed_groups
from swelter.operators.stations import with_obs_day
from swelter.plans.history.station_days import (
    STATION_DAY_KEY,
    monthly_table,
    undated_as_rejects,
    with_month,
)
from swelter.sinks.output import JobOutput
from swelter.sources.tables import read_table
from swelter.workspace import checkpoint

VERSION_ORDER = ["fetched_at", "response_pos"]
# Number of versions that one task can sort in memory.
VERSIONS_PER_TASK = 1_000_000


def merge_observations(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge the observations in ``data_dir``, as one batch, into the table of latest summaries."""
    observations = read_table(spark, data_dir, "observations")
    job = JobOutput(spark, output, "merge_observations")
    job.rejects.append(undated_as_rejects(observations))
    return upsert_observations(observations, job)


def upsert_observations(observations: DataFrame, output: JobOutput) -> DataFrame:
    """Upsert a batch of observations by station and day, and return the stored table.

    Only affected month partitions are rewritten. The upsert is idempotent, and batches may arrive
    in any order.
    """
    version_columns = [*STATION_DAY_KEY, "response_pos", "fetched_at"]
    versions = with_obs_day(observations).select(*version_columns, *READINGS)
    pre_aggregated = pre_aggregate_skewed_groups(
        versions, "station_code", newest_versions
    ).dropna(subset="obs_day")
    changes = enrich(
        clean_readings(_latest_versions_by_month(with_month(pre_aggregated)))
    ).select(
        *version_columns, "temp_mean", "humidity", "heat_index", "alert", "obs_month"
    )
    table = monthly_table(output, "newest_station_days")
    table.merge(changes, _latest_versions_by_month, arranged=True)
    return table.read().drop("obs_month")


def newest_versions(versions: DataFrame) -> DataFrame:
    return last_per_key(versions, STATION_DAY_KEY, VERSION_ORDER)


def _latest_versions_by_month(versions: DataFrame) -> DataFrame:
    """Repartition for the write, then keep each station-day's latest version in those partitions.

    Each month's partition count scales with its size, so per-task sorts don't grow with the table.
    """
    partition_counts = versions.groupBy("obs_month").agg(
        F.ceil(F.count("*") / VERSIONS_PER_TASK).alias("n")
    )
    # One row per month, so the window and the broadcast stay small.
    partition_ranges = checkpoint(
        partition_counts.withColumn("end", F.sum("n").over(Window.orderBy("obs_month")))
    )
    partition_id = F.col("end") - 1 - F.pmod(F.hash(*STATION_DAY_KEY), "n")
    repartitioned = (
        versions.join(F.broadcast(partition_ranges), "obs_month")
        .select(*versions.columns, partition_id.cast("int").alias("task"))
        .repartitionById(partition_ranges.agg(F.max("end")).first()[0] or 1, "task")
    )
    latest = last_per_key(
        repartitioned, ["obs_month", "obs_day", "station_code", "task"], VERSION_ORDER
    )
    return latest.select(*versions.columns)
