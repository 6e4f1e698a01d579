"""Window functions over daily time series.

The inputs have at most one row per station and day, so each window's size is bounded by the date
range, regardless of how many raw rows the station sent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def station_window() -> WindowSpec:
    """Return a window partitioned by station and ordered by day."""
    return Window.partitionBy("station_code").orderBy("obs_day")


def trailing_days_window(num_days: int, key: str = "station_code") -> WindowSpec:
    """Return a per-key window over the ``num_days`` calendar days ending on the row's day."""
    window = Window.partitionBy(key).orderBy(F.unix_date("obs_day"))
    return window.rangeBetween(1 - num_days, Window.currentRow)


def previous_day_value(value: Column | str) -> Column:
    """Return the station's ``value`` on the previous calendar day; null if that day has no row."""
    is_consecutive = F.lag("obs_day").over(station_window()) == F.date_sub("obs_day", 1)
    return F.when(is_consecutive, F.lag(value).over(station_window()))


def next_day_value(value: Column | str) -> Column:
    """Return the station's ``value`` on the next calendar day; null if that day has no row."""
    is_consecutive = F.lead("obs_day").over(station_window()) == F.date_add(
        "obs_day", 1
    )
    return F.when(is_consecutive, F.lead(value).over(station_window()))


def aggregate_consecutive_days(
    daily: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate each maximal run of consecutive days per key into one row (gaps and islands).

    Returns the keys, ``first_day``, ``last_day``, ``run_days`` and the results of ``agg_exprs``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("obs_day"))
    return (
        daily.withColumn("run", F.date_sub("obs_day", row_number))
        .groupBy(*keys, "run")
        .agg(
            F.min("obs_day").alias("first_day"),
            F.max("obs_day").alias("last_day"),
            F.count("*").cast("int").alias("run_days"),
            *agg_exprs,
        )
        .drop("run")
    )


def with_percentile(
    daily: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percent: int,
    *,
    size: str,
    threshold: str
) -> DataFrame:
    """Add each group's row count n as column ``size`` and its exact percentile as ``threshold``.

    Uses the nearest-rank method: the k-th smallest value, where k is ``percent`` of n, rounded up.
    """
    rank_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    meets_percentile = F.col("position") * 100 >= F.col(size) * percent
    return (
        daily.withColumns(
            {
                "position": F.row_number().over(rank_window),
                size: F.count("*").over(group_window),
            }
        )
        .withColumn(
            threshold,
            F.min(F.when(meets_percentile, F.col(value_col))).over(group_window),
        )
        .drop("position")
    )
