"""Fit an annual heat index curve for each station."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.dates import DAYS_PER_YEAR
from swelter.models.linear import season_features
from swelter.plans.history.station_days import select_heat_index_days, load_station_days

# Below this amplitude in °C, a curve has no meaningful peak.
MIN_AMPLITUDE = 0.001


def station_seasonal_curves(
    spark: SparkSession, data_dir: str, *, min_days: int = 300
) -> DataFrame:
    """Return an annual sinusoid's level, amplitude and peak for stations covering every month."""
    return fit_yearly_curves(load_station_days(spark, data_dir), min_days)


def fit_yearly_curves(station_days: DataFrame, min_days: int) -> DataFrame:
    """Fit ``y = level + b·cos + c·sin`` by least squares.

    A single aggregation computes each station's covariances, from which the two normal equations
    are solved in closed form. This avoids collecting any station's full series.
    """
    y = "corrected_index"
    cos = "season_cos"
    sin = "season_sin"
    moments = (
        select_heat_index_days(station_days)
        .withColumns(season_features())
        .groupBy("station_code")
        .agg(
            F.count("*").alias("day_count"),
            F.bit_count(F.bit_or(F.expr("shiftleft(1, month(obs_day))"))).alias(
                "months"
            ),
            *(F.avg(name).alias(name) for name in (y, cos, sin)),
            F.var_pop(y).alias("yy"),
            F.var_pop(cos).alias("cc"),
            F.var_pop(sin).alias("ss"),
            F.covar_pop(cos, sin).alias("cs"),
            F.covar_pop(cos, y).alias("cy"),
            F.covar_pop(sin, y).alias("sy"),
        )
        .where((F.col("day_count") >= min_days) & (F.col("months") == 12))
    )
    yy, cc, ss, cs, cy, sy, b, c = map(
        F.col, ("yy", "cc", "ss", "cs", "cy", "sy", "b", "c")
    )
    determinant = cc * ss - cs * cs
    amplitude = F.hypot(b, c)
    peak_offset_days = F.pmod(
        F.atan2(c, b) / (2 * math.pi) * DAYS_PER_YEAR, F.lit(DAYS_PER_YEAR)
    )
    return moments.withColumns(
        {"b": (cy * ss - sy * cs) / determinant, "c": (sy * cc - cy * cs) / determinant}
    ).select(
        "station_code",
        "day_count",
        (F.col(y) - b * F.col(cos) - c * F.col(sin)).alias("base_level"),
        amplitude.alias("amplitude"),
        F.when(amplitude >= MIN_AMPLITUDE, peak_offset_days).alias("peak_offset_days"),
        F.sqrt(F.greatest(yy - b * cy - c * sy, F.lit(0.0))).alias("rms_error"),
    )
