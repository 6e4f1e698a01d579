"""Row indexes and running maxima that avoid moving a whole table or key into one partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swelter.workspace import checkpoint


def with_row_index(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each row's zero-based ``position`` in ``order``, regardless of input partitioning."""
    partitioned = checkpoint(
        df.orderBy(*order).withColumns(
            {
                "block": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )
    # One row per partition, so the window and the broadcast stay small.
    sizes = partitioned.groupBy("block").agg(
        F.count("*").alias("size"), F.max("position").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("block")) - 1 - F.col("last")
    with_offsets = partitioned.join(
        F.broadcast(sizes.select("block", offset.alias("shift"))), "block"
    )
    return with_offsets.select(
        *df.columns, (F.col("position") + F.col("shift")).alias("position")
    )


def with_row_index_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its key, and the key's row count, ``key_size``.

    The ``keys`` must not be null.
    """
    indexed = with_row_index(df, [*keys, *order])
    # Checkpoint, as Spark can't split a skewed partition in a join with an unmaterialized aggregate.
    key_stats = checkpoint(
        indexed.groupBy(*keys).agg(
            F.min("position").alias("first"), F.count("*").alias("key_size")
        )
    )
    position = (F.col("position") - F.col("first")).alias("position")
    return indexed.join(key_stats, list(keys)).select(*df.columns, position, "key_size")


def with_preceding_max(
    df: DataFrame,
    *,
    key: str,
    order: Sequence[str],
    value: str,
    name: str,
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Add column ``name``, the maximum ``value`` over the key's preceding rows; null if none."""
    return with_preceding_maxima(
        df, key=key, order=order, values={name: value}, seeds=seeds
    )


def with_preceding_maxima(
    df: DataFrame,
    *,
    key: str,
    order: Sequence[str],
    values: Mapping[str, str],
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Add maxima over each key's preceding rows; ``values`` maps output names to input columns.

    ``order`` must be unique within a key. ``seeds`` can supply initial values for each key.

    The rows are evenly range-partitioned, so a hot key spans many partitions. Each partition is
    scanned independently, and the maxima of preceding ones come from one summary row per partition.
    """
    partitioned = checkpoint(
        df.repartitionByRange(key, *order).withColumn("block", F.spark_partition_id())
    )
    value_cols = list(values.values())
    summaries = partitioned.groupBy(key, "block").agg(
        *(F.max(col).alias(col) for col in value_cols)
    )
    if seeds is not None:
        summaries = summaries.unionByName(
            seeds.select(key, F.lit(-1).alias("block"), *value_cols)
        )
    preceding_frame = (Window.unboundedPreceding, -1)
    partition_window = (
        Window.partitionBy(key).orderBy("block").rowsBetween(*preceding_frame)
    )
    row_window = (
        Window.partitionBy(key, "block").orderBy(*order).rowsBetween(*preceding_frame)
    )
    prefix_cols = [
        F.max(value).over(partition_window).alias(name)
        for name, value in values.items()
    ]
    prefix_maxima = summaries.select(
        key, "block", F.struct(*prefix_cols).alias("carried")
    )
    maxima = {
        name: F.greatest(F.col("carried")[name], F.max(value).over(row_window))
        for name, value in values.items()
    }
    return (
        partitioned.join(prefix_maxima, [key, "block"])
        .withColumns(maxima)
        .drop("block", "carried")
    )
