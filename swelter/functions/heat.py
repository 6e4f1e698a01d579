"""The heat-index formula and the alert bands.

Each has a legacy and a corrected version. The dashboards have always used the legacy versions,
which remain the default for consistency with historical results. They have two known bugs:

* The high-humidity adjustment multiplies by the temperature where the standard formula subtracts
  it, so 30 degrees Celsius at 90% humidity gives an index of 456.39 instead of 40.77.
* The bands have gaps, such as 27.01 to 27.09, in which a valid index gets no alert.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Rothfusz regression (US National Weather Service, technical attachment SR 90-23):
# coefficient, exponent of temperature (Fahrenheit), exponent of relative humidity (percent).
REGRESSION_TERMS = (
    (-42.379, 0, 0),
    (2.04901523, 1, 0),
    (10.14333127, 0, 1),
    (-0.22475541, 1, 1),
    (-0.00683783, 2, 0),
    (-0.05481717, 0, 2),
    (0.00122874, 2, 1),
    (0.00085282, 1, 2),
    (-0.00000199, 2, 2),
)
# The regression applies when the simple estimate is at or above this value, in Fahrenheit.
REGRESSION_THRESHOLD_F = 80

# Alert bands in ascending order: label, lower bound, upper bound (Celsius, both inclusive).
ALERT_BANDS = (
    ("NORMAL", float("-inf"), 27.0),
    ("CAUTELA", 27.1, 32.0),
    ("CAUTELA EXTREMA", 32.1, 41.0),
    ("PERIGO", 41.1, 54.0),
)
HIGHEST_ALERT = "PERIGO EXTREMO"
ALERTS = (*(label for label, _, _ in ALERT_BANDS), HIGHEST_ALERT)
NOT_AVAILABLE = "N/A"

# A day is hot above the caution band, and dangerous above the extreme-caution band.
HOT_THRESHOLD = 32.0
DANGER_THRESHOLD = 41.0


def to_fahrenheit(celsius: Column) -> Column:
    return celsius * 9 / 5 + 32


def to_celsius(fahrenheit: Column) -> Column:
    return (fahrenheit - 32) * 5 / 9


def formula_branch(temp_f: Column, humidity: Column) -> Column:
    """Return the formula branch that applies: simple, dry, humid or regression."""
    return (
        F.when(_simple_estimate(temp_f, humidity) < REGRESSION_THRESHOLD_F, "simple")
        .when(_is_dry(temp_f, humidity), "dry")
        .when(_is_humid(temp_f, humidity), "humid")
        .otherwise("regression")
    )


def heat_index_fahrenheit(
    temp_f: Column, humidity: Column, *, corrected: bool = False
) -> Column:
    """Compute the unrounded heat index in Fahrenheit.

    Set ``corrected`` to use the standard high-humidity adjustment.
    """
    simple = _simple_estimate(temp_f, humidity)
    dry_adjustment = (3.25 - 0.25 * humidity) * F.sqrt((17 - F.abs(temp_f - 95)) / 17)
    humid_adjustment = (
        0.02 * (humidity - 85) * (87 - temp_f if corrected else 87 * temp_f)
    )
    adjustment = (
        F.when(_is_dry(temp_f, humidity), -dry_adjustment)
        .when(_is_humid(temp_f, humidity), humid_adjustment)
        .otherwise(0.0)
    )
    adjusted = _regression(temp_f, humidity) + adjustment
    return F.when(simple < REGRESSION_THRESHOLD_F, simple).otherwise(adjusted)


def alert_label(index: Column, *, gapless: bool = False) -> Column:
    """Map a heat index in Celsius to its alert label. ``gapless`` makes the bands contiguous."""
    label = F.when(F.isnan(index), NOT_AVAILABLE)
    for name, lower, upper in ALERT_BANDS:
        label = label.when(
            index <= upper if gapless else index.between(lower, upper), name
        )
    return label.when(index > ALERT_BANDS[-1][2], HIGHEST_ALERT).otherwise(
        NOT_AVAILABLE
    )


def alert_severity(label: Column) -> Column:
    """Return the alert's severity from 1 (lowest) to 5 (highest), or 0 for N/A."""
    return F.array_position(F.lit(list(ALERTS)), label)


def _simple_estimate(temp_f: Column, humidity: Column) -> Column:
    return 1.1 * temp_f - 10.3 + 0.047 * humidity


def _regression(temp_f: Column, humidity: Column) -> Column:
    # Compute powers first, then evaluate left to right. Reordering the floating-point operations
    # can change the second decimal place.
    temp_factors = ([], [temp_f], [temp_f * temp_f])
    humidity_factors = ([], [humidity], [humidity * humidity])
    terms = (
        reduce(operator.mul, temp_factors[p] + humidity_factors[q], F.lit(coefficient))
        for coefficient, p, q in REGRESSION_TERMS
    )
    return reduce(operator.add, terms)


def _is_dry(temp_f: Column, humidity: Column) -> Column:
    return temp_f.between(80, 112) & (humidity <= 13)


def _is_humid(temp_f: Column, humidity: Column) -> Column:
    return temp_f.between(80, 87) & (humidity > 85)
