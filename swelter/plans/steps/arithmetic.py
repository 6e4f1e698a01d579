"""Calculation steps that derive the heat index and alert from the measurements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.heat import (
    alert_label,
    formula_branch,
    heat_index_fahrenheit,
    to_celsius,
    to_fahrenheit,
)
from swelter.functions.numbers import is_finite, round_hundredths
from swelter.operators.enrich import add_heat, impute_mean, midpoint
from swelter.sources.tables import read_table

ID_COLUMNS = ("response_pos", "station_code")


def round_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's midpoint before and after rounding; half lie near a rounding tie."""
    observations = read_table(spark, data_dir, "observations").where(
        is_finite(midpoint())
    )
    return observations.select(
        *ID_COLUMNS,
        midpoint().alias("midpoint"),
        round_hundredths(midpoint()).alias("rounded"),
    )


def impute_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's mean temperature and whether it was imputed from the midpoint."""
    imputed = impute_mean(read_table(spark, data_dir, "observations"))
    return imputed.select(*ID_COLUMNS, "temp_min", "temp_max", "temp_mean", "imputed")


def temperatures_in_fahrenheit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heat index inputs: each finite measured mean in Fahrenheit, with its humidity."""
    temp_f = to_fahrenheit(F.col("temp_mean")).alias("temp_f")
    return _read_finite_observations(spark, data_dir).select(
        *ID_COLUMNS, temp_f, "humidity"
    )


def heat_index_in_fahrenheit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formula branch and the unrounded deployed and corrected indexes in Fahrenheit."""
    input_cols = F.col("temp_f"), F.col("humidity")
    return temperatures_in_fahrenheit(spark, data_dir).select(
        *ID_COLUMNS,
        formula_branch(*input_cols).alias("branch"),
        heat_index_fahrenheit(*input_cols).alias("deployed"),
        heat_index_fahrenheit(*input_cols, corrected=True).alias("corrected"),
    )


def heat_index_in_celsius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded deployed and corrected heat indexes in Celsius."""
    celsius_cols = {name: to_celsius(F.col(name)) for name in ("deployed", "corrected")}
    return heat_index_in_fahrenheit(spark, data_dir).withColumns(celsius_cols)


def alerts_under_each_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measured observation's alert under the deployed, gapless and corrected rules."""
    return add_heat(_read_finite_observations(spark, data_dir)).select(
        *ID_COLUMNS,
        "heat_index",
        "alert",
        alert_label(F.col("heat_index"), gapless=True).alias("gapless_alert"),
        alert_label(F.col("corrected_index"), gapless=True).alias("corrected_alert"),
    )


def _read_finite_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    observations = read_table(spark, data_dir, "observations")
    return observations.where(
        is_finite(F.col("temp_mean")) & is_finite(F.col("humidity"))
    )
