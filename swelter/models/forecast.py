"""Next-day heat index forecast and hot-day probability.

Weather reverts to a station's recent mean, so both models use recent days' deviations from that
baseline. Deviations are scaled by the station's typical day-to-day change (``step``), which lets
stable and volatile stations share one model. Every input comes from a trailing window over the
station's own series: no future data leaks in, and a new station can be forecast from its first day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.heat import HOT_THRESHOLD
from swelter.functions.numbers import clamp
from swelter.models.linear import TRAINING_CUTOFF, LinearModel, season_features
from swelter.operators.enrich import half_range, midpoint
from swelter.operators.series import (
    next_day_value,
    trailing_days_window,
    previous_day_value,
)
from swelter.plans.history.station_days import STATION_DAY_KEY, load_station_days
from swelter.sinks.output import JobOutput
from swelter.workspace import checkpoint

LOOKBACK_DAYS = 21
# The prior for a station's day-to-day change in °C, and the prior's weight in days.
ASSUMED_STEP, ASSUMED_DAYS = 2.0, 2
# Caps that limit the effect of sensor spikes: on the daily change in °C, and on scaled features.
MAX_STEP, MAX_STEPS_AWAY = 8.0, 8.0


def forecast_next_day_heat(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    retrain: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Forecast each station's heat index for the next day."""
    job_output = JobOutput(spark, output, "forecast_next_day_heat")
    station_days = checkpoint(with_lag_features(load_station_days(spark, data_dir)))
    features = _forecast_features()
    if retrain:
        label = _scaled_difference("next_index", F.col("level"))
        LinearModel.fit(
            _filter_training_days(station_days, cutoff), features, label
        ).save(job_output, "model")
    forecast = F.col("level") + F.col("step") * LinearModel.load(
        job_output, "model"
    ).score(features)
    return station_days.where(F.col("obs_day") >= cutoff).select(
        *STATION_DAY_KEY,
        "corrected_index",
        "next_index",
        forecast.alias("forecast_index"),
    )


def predict_hot_day_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    retrain: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Predict the probability, per station and day, that the next day is above the caution band."""
    job_output = JobOutput(spark, output, "predict_hot_day_risk")
    station_days = checkpoint(with_lag_features(load_station_days(spark, data_dir)))
    features = _risk_features()
    hot_tomorrow = F.col("next_index") > HOT_THRESHOLD
    if retrain:
        training_days = _filter_training_days(station_days, cutoff)
        LinearModel.fit(training_days, features, hot_tomorrow, "binomial").save(
            job_output, "model"
        )
    log_odds = LinearModel.load(job_output, "model").score(features)
    return station_days.where(F.col("obs_day") >= cutoff).select(
        *STATION_DAY_KEY,
        (F.col("corrected_index") > HOT_THRESHOLD).alias("hot_today"),
        hot_tomorrow.alias("hot_tomorrow"),
        (1 / (1 + F.exp(-log_odds))).alias("probability"),
    )


def with_lag_features(station_days: DataFrame) -> DataFrame:
    """Build the features and the ``next_index`` target for each day with a non-null heat index."""
    heat_index = F.col("corrected_index")
    window = trailing_days_window(LOOKBACK_DAYS)
    count = F.count(heat_index).over(window)
    total = F.sum(heat_index).over(window)
    # Trim the minimum and maximum so that a single spike doesn't inflate the baseline for weeks.
    trimmed_sum = (
        total - F.max(heat_index).over(window) - F.min(heat_index).over(window)
    )
    previous = F.col("previous_index")
    daily_change = F.when(
        previous.isNotNull(), F.least(F.abs(heat_index - previous), F.lit(MAX_STEP))
    )
    total_change = (
        F.coalesce(F.sum(daily_change).over(window), F.lit(0.0))
        + ASSUMED_STEP * ASSUMED_DAYS
    )
    yesterday = F.coalesce(previous, heat_index)
    mean_is_spike = F.abs(F.col("temp_mean") - midpoint()) > half_range()
    return (
        station_days.where(heat_index.isNotNull())
        .withColumns(
            {
                "previous_index": previous_day_value(heat_index),
                "next_index": next_day_value(heat_index),
            }
        )
        .select(
            *STATION_DAY_KEY,
            heat_index,
            "next_index",
            "imputed",
            F.when(mean_is_spike, yesterday).otherwise(heat_index).alias("today"),
            yesterday.alias("yesterday"),
            F.when(count > 2, trimmed_sum / (count - 2))
            .otherwise(total / count)
            .alias("level"),
            (total_change / (F.count(previous).over(window) + ASSUMED_DAYS)).alias(
                "step"
            ),
        )
    )


def _filter_training_days(station_days: DataFrame, cutoff: date) -> DataFrame:
    """Keep the rows whose next-day target is non-null and dated before the cutoff."""
    return station_days.where(
        F.col("next_index").isNotNull() & (F.date_add("obs_day", 1) < cutoff)
    )


def _scaled_difference(col_name: str, baseline: Column | float) -> Column:
    return clamp(
        (F.col(col_name) - baseline) / F.col("step"), -MAX_STEPS_AWAY, MAX_STEPS_AWAY
    )


def _forecast_features() -> dict[str, Column]:
    deviations = {
        name: _scaled_difference(name, F.col("level"))
        for name in ("today", "yesterday")
    }
    return deviations | _shared_features()


def _risk_features() -> dict[str, Column]:
    margins = {
        name: _scaled_difference(name, HOT_THRESHOLD)
        for name in ("today", "yesterday", "level")
    }
    return margins | _shared_features()


def _shared_features() -> dict[str, Column]:
    # The midpoint has a warm bias, so an imputed day tends to be followed by a cooler one.
    return {"imputed": F.col("imputed").cast("double"), **season_features()}
