"""Impute missing mean temperatures more accurately than the min/max midpoint does.

Temperature stays near the daily minimum longer than near the maximum, especially on humid days. The
model estimates how far the mean falls below the midpoint, as a fraction of the daily range.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.numbers import clamp
from swelter.models.linear import TRAINING_CUTOFF, LinearModel
from swelter.operators.enrich import half_range, measured_mean, midpoint
from swelter.plans.history.station_days import STATION_DAY_KEY, load_station_days
from swelter.sinks.output import JobOutput
from swelter.workspace import checkpoint


def learn_mean_temperature(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    retrain: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Estimate the mean temperature of each day from ``cutoff`` onward that has a min and max."""
    job_output = JobOutput(spark, output, "learn_mean_temperature")
    station_days = checkpoint(
        filter_days_with_extremes(load_station_days(spark, data_dir))
    )
    if retrain:
        train_mean_model(station_days.where(F.col("obs_day") < cutoff)).save(
            job_output, "model"
        )
    estimate = predicted_mean(LinearModel.load(job_output, "model"))
    return station_days.where(F.col("obs_day") >= cutoff).select(
        *STATION_DAY_KEY, "measured_mean", "midpoint", estimate.alias("predicted_mean")
    )


def filter_days_with_extremes(station_days: DataFrame) -> DataFrame:
    return station_days.dropna(subset=["temp_min", "temp_max"]).select(
        *STATION_DAY_KEY,
        "humidity",
        measured_mean().alias("measured_mean"),
        midpoint().alias("midpoint"),
        half_range().alias("half_range"),
    )


def train_mean_model(station_days: DataFrame) -> LinearModel:
    residual = F.col("measured_mean") - F.col("midpoint")
    # A mean outside the day's min/max range is a sensor spike and would skew the least-squares fit.
    return LinearModel.fit(
        station_days.where(F.abs(residual) <= F.col("half_range")),
        _features(),
        residual,
    )


def predicted_mean(model: LinearModel) -> Column:
    half_range_col = F.col("half_range")
    return F.col("midpoint") + clamp(
        model.score(_features()), -half_range_col, half_range_col
    )


def _features() -> dict[str, Column]:
    half_range_col = F.col("half_range")
    humidity = F.col("humidity")
    # When humidity is missing, the temperature range is a proxy for how dry the air was.
    range_without_humidity = F.when(humidity.isNull(), half_range_col).otherwise(0.0)
    return {
        "half_range": half_range_col,
        "humid_range": half_range_col * F.coalesce(humidity, F.lit(0.0)) / 100,
        "blind_range": range_without_humidity,
        "blind_range_squared": range_without_humidity * range_without_humidity,
    }
