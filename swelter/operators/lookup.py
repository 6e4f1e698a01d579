"""Many-to-one joins for cases where Spark's automatic skew join handling does not apply.

These are joins in stateful streams, and joins followed by an aggregation on the join key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swelter.workspace import checkpoint

BROADCAST_LIMIT_BYTES = 64 << 20
SALT_BUCKETS = 32


def fits_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Check a materialized table's JSON size, an upper bound on its memory use, against the limit."""
    size_bytes = df.agg(
        F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))
    ).first()[0]
    return (size_bytes or 0) <= limit_bytes


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits; otherwise its join shuffles."""
    return F.broadcast(df) if fits_broadcast(df, limit_bytes) else df


def join_lookup_table(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    *,
    spread_by: str,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Left-join a static ``lookup`` table that has one row per ``join_key``.

    The table is broadcast if it fits within ``limit_bytes``. Otherwise the join is salted with
    ``spread_by``, a column that varies within a key, to distribute a hot key across many tasks.
    """
    lookup = checkpoint(lookup)
    if fits_broadcast(lookup, limit_bytes):
        return df.join(F.broadcast(lookup), join_key, "left")
    salted = df.withColumn("salt", F.pmod(F.hash(spread_by), F.lit(SALT_BUCKETS)))
    replicated = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    return salted.join(replicated, [join_key, "salt"], "left").drop("salt")
