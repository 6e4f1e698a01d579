"""Deduplication by key.

Rows are reduced map-side before the shuffle, so a hot key is shuffled as one row per task. Rows
with the same key that tie on ``order`` must be exact duplicates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swelter.operators.lookup import broadcast_if_small
from swelter.workspace import checkpoint

# Skew threshold: a group with more rows than this is too large to shuffle to one task unreduced.
CROWDED_ROWS = 20_000

_FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date", "timestamp"}


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``, preserving nulls in other columns."""
    return _deduplicate_by_key(df, keys, order, highest=False)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``, preserving nulls in other columns."""
    return _deduplicate_by_key(df, keys, order, highest=True)


def pre_aggregate_skewed_groups(
    df: DataFrame, group_col: str, reducer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reducer`` to rows with a skewed ``group_col`` key, leaving other rows unchanged.

    Intended for rows that will be shuffled and reduced downstream anyway. It avoids an extra sort
    and shuffle of the full input, while ensuring that no task receives all rows of a hot key.
    """
    group_counts = df.groupBy(F.col(group_col).alias("crowded")).count()
    skewed_keys = broadcast_if_small(
        checkpoint(group_counts.where(F.col("count") > CROWDED_ROWS))
    )
    join_condition = F.col(group_col).eqNullSafe(F.col("crowded"))
    reduced = checkpoint(reducer(df.join(skewed_keys, join_condition, "semi")))
    return df.join(skewed_keys, join_condition, "anti").unionByName(reduced)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], highest: bool
) -> DataFrame:
    """Deduplicate with a hash aggregate if possible; it avoids a sort but needs fixed-width types.

    Otherwise Spark would fall back to a sort aggregate, and a ``row_number`` filter is twice as fast.
    """
    value_types = {name: data_type for name, data_type in df.dtypes if name not in keys}
    if len(order) == 1 and _FIXED_WIDTH_TYPES.issuperset(value_types.values()):
        agg_func = F.max_by if highest else F.min_by
        return df.groupBy(*keys).agg(
            *(agg_func(name, order[0]).alias(name) for name in value_types)
        )
    window = Window.partitionBy(*keys).orderBy(
        *map(F.desc if highest else F.asc, order)
    )
    ranked = df.withColumn("place_in_key", F.row_number().over(window))
    return ranked.where(F.col("place_in_key") == 1).select(*keys, *value_types)
