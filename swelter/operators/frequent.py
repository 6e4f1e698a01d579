"""Detection of hot keys, which account for a large fraction of a table's rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_hot_keys(df: DataFrame, key: str, min_fraction: float) -> DataFrame:
    """Return keys with at least ``min_fraction`` of the rows, plus ``row_count`` and ``total_rows``.

    Counts are partially aggregated map-side, so a hot key is shuffled as one row per task.
    """
    total_rows = df.agg(F.count("*")).scalar()
    counts = (
        df.groupBy(key)
        .agg(F.count("*").alias("row_count"))
        .withColumn("total_rows", total_rows)
    )
    return counts.where(F.col("row_count") / F.col("total_rows") >= min_fraction)
