"""Parsing, validation, rounding and formatting of measurements."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ASCII decimal with optional sign and exponent. A plain Spark cast also accepts "25d" or "nan".
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

# At or above this magnitude, doubles are more than 0.01 apart, so rounding is a no-op.
_HUNDREDTHS_PRECISION_LIMIT = 2.0**46


def is_finite(value: Column) -> Column:
    """Return false for infinity and NaN (which Spark sorts above infinity). Nulls propagate."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp a non-null value to the range ``[lower, upper]``."""
    return F.greatest(F.lit(lower), F.least(value, F.lit(upper)))


def parse_measurement(text: Column) -> Column:
    """Parse a decimal string as a double, returning null for null and NaN for malformed input.

    Malformed and missing values are kept distinct because only a missing mean may be imputed.
    """
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")).when(
        text.isNotNull(), math.nan
    )


def round_hundredths(value: Column) -> Column:
    """Round the exact binary value to two decimal places, using round-half-to-even.

    This matches formatting a double with two decimals: 2.675 gives 2.67, as the double is slightly
    below 2.675. ``round`` and ``bround`` use the shortest decimal representation and give 2.68.

    Scaling by 100 only gives a wrong result when the product itself rounds to a tie. The rounding
    error is recovered using 100 = 128 - 32 + 4, where each step is exact, and breaks the tie.
    """
    scaled = value * 100
    rounding_error = value * 128 - scaled - value * 32 + value * 4
    is_tie = F.abs(scaled - F.rint(scaled)) == 0.5
    hundredths = F.rint(
        F.when(is_tie, scaled + F.signum(rounding_error) / 2).otherwise(scaled)
    )
    return F.when(
        F.abs(value) < _HUNDREDTHS_PRECISION_LIMIT, hundredths / 100
    ).otherwise(value)


def format_hundredths(value: Column) -> Column:
    """Format with exactly two decimal places, no thousands separators and no negative zero."""
    return round_hundredths(value).try_cast("decimal(38, 2)").cast("string")
