"""Completeness metrics and short-gap interpolation for station time series."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.operators.enrich import add_heat
from swelter.operators.series import station_window
from swelter.plans.history.station_days import load_station_days, with_month


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of reported days and the longest gap for each station and month."""
    return compute_monthly_completeness(load_station_days(spark, data_dir))


def compute_monthly_completeness(station_days: DataFrame) -> DataFrame:
    month_length = F.dayofmonth(F.last_day("obs_month"))
    # Set one bit per reported day plus an end-of-month sentinel bit, so gaps are runs of zeros.
    day_mask = F.bit_or(_bit_mask(F.dayofmonth("obs_day") - 1)).bitwiseOR(
        _bit_mask(month_length)
    )
    gap_lengths = F.transform(
        F.split(F.bin(day_mask), "1"), lambda zeros: F.length(zeros)
    )
    return (
        with_month(station_days)
        .groupBy("station_code", "obs_month")
        .agg(
            F.count("*").cast("int").alias("days_reported"),
            F.count_if("imputed").cast("int").alias("days_imputed"),
            F.count("heat_index").cast("int").alias("days_with_index"),
            (F.count("heat_index") / month_length).alias("coverage"),
            F.array_max(gap_lengths).alias("longest_gap"),
        )
    )


def interpolate_short_gaps(
    spark: SparkSession, data_dir: str, *, max_gap_days: int = 3
) -> DataFrame:
    """Estimate the heat index for each day of a short gap from the readings on either side."""
    return fill_short_gaps(load_station_days(spark, data_dir), max_gap_days)


def fill_short_gaps(station_days: DataFrame, max_gap_days: int) -> DataFrame:
    """Linearly interpolate missing readings between the nearest anchors (days with a heat index).

    Each row is exploded into its own day and the missing days after it, so the series is read once
    and needs no calendar join.
    """
    window = station_window()
    anchor = F.when(
        F.col("heat_index").isNotNull(), F.struct("obs_day", "temp_mean", "humidity")
    )
    lookahead_window = window.rowsBetween(1, max_gap_days + 1)
    span_days = F.datediff("after.obs_day", "before.obs_day")
    elapsed_days = F.datediff("gap_day", "before.obs_day")
    had_row = F.col("gap_day") == F.col("obs_day")

    def interpolate_if_missing(name: str) -> Column:
        prev_value = F.col("before")[name]
        next_value = F.col("after")[name]
        interpolated = prev_value + (next_value - prev_value) * elapsed_days / span_days
        return F.coalesce(F.when(had_row, F.col(name)), interpolated).alias(name)

    gap_days = (
        station_days.withColumn("anchor", anchor)
        .withColumns(
            {
                "before": F.last("anchor", ignorenulls=True).over(window),
                "after": F.first("anchor", ignorenulls=True).over(lookahead_window),
                "last_own_day": F.date_sub(F.lead("obs_day").over(window), 1),
            }
        )
        .where(span_days.between(2, max_gap_days + 1))
        .withColumn("gap_day", F.explode(F.sequence("obs_day", "last_own_day")))
        .where(elapsed_days > 0)
        .select(
            "station_code",
            F.col("gap_day").alias("obs_day"),
            had_row.alias("had_row"),
            interpolate_if_missing("temp_mean"),
            interpolate_if_missing("humidity"),
        )
    )
    return add_heat(gap_days).drop("corrected_index")


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
