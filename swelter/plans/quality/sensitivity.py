"""Sensitivity of alerts to imputed means and to using each day's first summary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.wire import READINGS
from swelter.operators.enrich import clean_readings, enrich, measured_mean
from swelter.operators.stations import filter_valid_dates
from swelter.plans.history.directory import load_directory, with_state
from swelter.plans.history.revisions import VERSION_ORDER
from swelter.plans.history.station_days import (
    STATION_DAY_KEY,
    load_station_days,
    with_month,
)
from swelter.sources.tables import read_table


def imputation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report midpoint imputation error and the resulting alert changes by state and month."""
    return compute_imputation_errors(
        load_station_days(spark, data_dir), load_directory(spark, data_dir)
    )


def compute_imputation_errors(
    station_days: DataFrame, directory: DataFrame
) -> DataFrame:
    """Mask and impute the mean of each complete day, then compare it with the measured mean."""
    masked = (
        station_days.withColumns(
            {"measured": measured_mean(), "measured_alert": F.col("alert")}
        )
        .dropna(subset=["measured", *READINGS])
        .withColumn("temp_mean", F.lit(None).cast("double"))
    )
    error = F.col("temp_mean") - F.col("measured")
    station_months = (
        with_month(enrich(masked))
        .groupBy("station_code", "obs_month")
        .agg(
            F.count("*").alias("days"),
            F.sum(error).alias("errors"),
            F.sum(F.abs(error)).alias("absolute_errors"),
            F.sum(error * error).alias("squared_errors"),
            F.count_if(F.col("alert") != F.col("measured_alert")).alias(
                "alerts_changed"
            ),
        )
    )
    station_day_count = F.sum("days")
    return (
        with_state(station_months, directory)
        .groupBy("state", "obs_month")
        .agg(
            station_day_count.alias("station_days"),
            (F.sum("errors") / station_day_count).alias("mean_error"),
            (F.sum("absolute_errors") / station_day_count).alias("mean_abs_error"),
            F.sqrt(F.sum("squared_errors") / station_day_count).alias("rms_error"),
            F.sum("alerts_changed").alias("alerts_changed"),
        )
    )


def revision_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count revised station-days by month, initial alert and final alert."""
    return compare_revisions(read_table(spark, data_dir, "observations"))


def compare_revisions(observations: DataFrame) -> DataFrame:
    """Compare alerts between the first and latest versions of each revised station-day.

    Both versions are selected in one aggregation, and only revised days are enriched.
    """
    readings = F.struct(*READINGS)
    revised = (
        filter_valid_dates(observations)
        .groupBy(*STATION_DAY_KEY)
        .agg(
            F.min_by(readings, "response_pos").alias("first"),
            F.max_by(readings, F.struct(*VERSION_ORDER)).alias("final"),
            (F.min("response_pos") < F.max("response_pos")).alias("revised"),
        )
        .where("revised")
    )
    for version in ("first", "final"):
        revised = _with_alert_from_readings(revised, F.col(version), f"{version}_alert")
    return (
        with_month(revised)
        .groupBy("obs_month", "first_alert", "final_alert")
        .agg(
            F.count("*").alias("station_days"),
            F.count_distinct("station_code").alias("station_count"),
        )
    )


def _with_alert_from_readings(
    df: DataFrame, readings: Column, output_col: str
) -> DataFrame:
    unpacked = df.withColumns({reading: readings[reading] for reading in READINGS})
    return enrich(clean_readings(unpacked)).select(
        *df.columns, F.col("alert").alias(output_col)
    )
