"""Checkpointing and shuffle cleanup for intermediate results of multi-stage jobs."""

from pyspark.sql import DataFrame

from swelter.workspace import checkpoint


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and immediately delete its upstream shuffle files.

    Otherwise they remain until the next garbage collection and accumulate on disk across stages.
    """
    # Use a separate query plan so the caller's DataFrame doesn't reference deleted shuffles.
    df = df.select("*")
    checkpointed_df = checkpoint(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df
