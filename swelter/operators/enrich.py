"""Imputation, heat index and alert for any table or stream that has the four readings."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swelter.functions.heat import (
    alert_label,
    heat_index_fahrenheit,
    to_celsius,
    to_fahrenheit,
)
from swelter.functions.numbers import is_finite, round_hundredths
from swelter.operators.evaluation import built_once, with_columns_evaluated_once

# Inclusive ranges for a working sensor: Celsius for temperatures, percent for humidity.
PLAUSIBLE_RANGES = {
    "temp_mean": (-60.0, 60.0),
    "temp_min": (-60.0, 60.0),
    "temp_max": (-60.0, 60.0),
    "humidity": (0.0, 100.0),
}


@dataclass(frozen=True)
class HeatRules:
    """Flags that correct known defects in the deployed rules; see :mod:`swelter.functions.heat`."""

    corrected_formula: bool = False
    gapless_bands: bool = False


DEPLOYED_RULES = HeatRules()


def is_plausible(column_name: str) -> Column:
    """Check whether the named reading is within its range; false for NaN, null for null."""
    return F.col(column_name).between(*PLAUSIBLE_RANGES[column_name])


def midpoint() -> Column:
    return (F.col("temp_max") + F.col("temp_min")) / 2


def half_range() -> Column:
    """Return half the temperature range, even if the minimum and maximum are swapped."""
    return F.abs(F.col("temp_max") - F.col("temp_min")) / 2


def measured_mean() -> Column:
    """Return the mean temperature of an enriched row, or null if it was imputed."""
    return F.when(~F.col("imputed"), F.col("temp_mean"))


@built_once
def uses_bad_number() -> Column:
    """Check whether enrichment would use a NaN or infinite value. Unused readings are ignored."""
    invalid_min_max = F.col("temp_mean").isNull() & _is_non_finite_pair(
        F.col("temp_min"), F.col("temp_max")
    )
    return invalid_min_max | _is_non_finite_pair(
        F.coalesce("temp_mean", midpoint()), F.col("humidity")
    )


def clean_readings(readings: DataFrame) -> DataFrame:
    """Replace readings outside their plausible range with null."""
    return readings.withColumns(_plausible_readings())


def impute_mean(readings: DataFrame) -> DataFrame:
    """Fill a null ``temp_mean`` with the rounded min/max midpoint, and add the ``imputed`` flag."""
    return with_columns_evaluated_once(readings, **_imputation_columns())


def add_heat(readings: DataFrame, rules: HeatRules = DEPLOYED_RULES) -> DataFrame:
    """Add ``heat_index``, its ``alert``, and ``corrected_index``, which uses the standard formula.

    Both indexes are in Celsius, rounded to two decimals, and null if the mean or humidity is null.
    """
    unrounded = (
        readings.withColumn("temp_f", to_fahrenheit(F.col("temp_mean")))
        .withColumns(_unrounded_indexes(rules.corrected_formula))
        .drop("temp_f")
    )
    rounded = with_columns_evaluated_once(unrounded, **_rounded_heat_indexes())
    return rounded.withColumn("alert", _alert(rules.gapless_bands))


def enrich(readings: DataFrame, rules: HeatRules = DEPLOYED_RULES) -> DataFrame:
    """Impute the mean, then add the heat indexes and the alert. Does not shuffle."""
    return add_heat(impute_mean(readings), rules)


def _is_non_finite_pair(left: Column, right: Column) -> Column:
    return left.isNotNull() & right.isNotNull() & ~(is_finite(left) & is_finite(right))


@built_once
def _plausible_readings() -> dict[str, Column]:
    return {name: F.when(is_plausible(name), F.col(name)) for name in PLAUSIBLE_RANGES}


@built_once
def _imputation_columns() -> dict[str, Column]:
    return {
        "temp_mean": F.coalesce("temp_mean", round_hundredths(midpoint())),
        "imputed": F.col("temp_mean").isNull() & midpoint().isNotNull(),
    }


@built_once
def _unrounded_indexes(corrected_formula: bool) -> dict[str, Column]:
    inputs = F.col("temp_f"), F.col("humidity")
    return {
        "heat_index": to_celsius(
            heat_index_fahrenheit(*inputs, corrected=corrected_formula)
        ),
        "corrected_index": to_celsius(heat_index_fahrenheit(*inputs, corrected=True)),
    }


@built_once
def _rounded_heat_indexes() -> dict[str, Column]:
    return {
        name: F.when(is_finite(F.col(name)), round_hundredths(F.col(name)))
        for name in ("heat_index", "corrected_index")
    }


@built_once
def _alert(gapless: bool) -> Column:
    return alert_label(F.col("heat_index"), gapless=gapless)
