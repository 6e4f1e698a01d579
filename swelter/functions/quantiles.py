"""Approximate percentiles as aggregate columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The relative rank error is at most about 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000


def approx_percentiles(value: Column | str, *percents: int) -> list[Column]:
    """Return columns such as ``p50`` and ``p99``, computed from one mergeable sketch per group."""
    estimates = F.percentile_approx(
        value, [percent / 100 for percent in percents], RANK_ACCURACY
    )
    return [
        estimates[index].alias(f"p{percent}") for index, percent in enumerate(percents)
    ]
