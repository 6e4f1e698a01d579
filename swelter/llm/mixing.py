"""Mix data sources to target weights using only DataFrame functions.

Word counts are summed per source, the budget is allocated by weight, and a source's sampling rate
is its target divided by its size. Each document is emitted ``floor(rate)`` times, plus once more
with probability equal to the fractional part of the rate. Sampling is hash-based, so it is
deterministic across reruns and task retries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swelter.llm.texts import word_count
from swelter.operators.lookup import join_lookup_table

RANDOM_BITS = 53


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, using ``default`` for unlisted sources."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), value)
        for name, value in weights.items()
    ]
    return F.coalesce(*cases, F.lit(default))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources in code-point order, nulls last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.get(F.lit([float(weight) for weight in weights]), rank % len(weights))


def compute_source_targets(
    docs: DataFrame, weight: Column, budget: float, max_repeats: float
) -> DataFrame:
    """Return one row per ``source``, with its ``source_size`` and ``target`` in words.

    A total of ``budget`` times the corpus word count is allocated by ``weight``. Each target is
    capped at ``max_repeats`` times the source size, and the excess is redistributed by weight.
    """
    sources = docs.groupBy("source").agg(F.sum(word_count("text")).alias("source_size"))
    sources = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    cap = F.when(
        F.col("weight") > 0, F.col("source_size") * float(max_repeats)
    ).otherwise(0.0)
    # Water-filling: sources reach their caps in this order. Assuming all preceding rows are capped
    # gives a lower bound on words per unit of weight, which is tight at the first uncapped source.
    cap_order = Window.orderBy(F.try_divide(cap, "weight"), "source")
    preceding_rows = cap_order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = cap_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def remaining(total: Column, used: Column) -> Column:
        return F.sum(total).over(all_rows) - F.coalesce(
            F.sum(used).over(preceding_rows), F.lit(0.0)
        )

    remaining_words = remaining(F.col("source_size") * float(budget), cap)
    words_per_weight = F.try_divide(
        remaining_words, remaining(F.col("weight"), F.col("weight"))
    )
    target = F.least(cap, F.col("weight") * F.max("level").over(all_rows))
    sources_with_level = sources.withColumn("level", words_per_weight)
    return sources_with_level.select("source", "source_size", target.alias("target"))


def plan_mix(
    docs: DataFrame,
    weight: Column,
    *,
    budget: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 0
) -> DataFrame:
    """Add a ``mix`` struct: the source's ``source_size`` and ``target``, and the row's ``copies``.

    ``weight`` is an expression over ``source``; null or negative weights are treated as 0. A null
    source forms its own group, null text counts as zero words, and a source with no words gets no
    copies. Duplicate rows are all counted, and rows with the same ``doc_id`` (including null) get
    the same random draw. An existing ``mix`` column is replaced.
    """
    # Wrap the source in a struct to make the join null-safe.
    join_key = F.struct("source").alias("key")
    targets = compute_source_targets(docs, weight, budget, max_repeats).select(
        join_key, "source_size", "target"
    )
    keyed_docs = docs.select(join_key, "doc_id", F.struct("*").alias("document"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    draw = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 64 - RANDOM_BITS)
        / 2.0**RANDOM_BITS
    )
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("bigint")
    return join_lookup_table(keyed_docs, targets, "key", spread_by="doc_id").select(
        *[F.col("document")[name].alias(name) for name in docs.drop("mix").columns],
        F.struct("source_size", "target", copies.alias("copies")).alias("mix"),
    )


def explode_copies(planned_docs: DataFrame) -> DataFrame:
    """Explode the output of :func:`plan_mix` to one row per copy, with a zero-based ``copy_no``."""
    copy_numbers = F.slice(
        F.sequence(F.lit(0), F.col("mix.copies")), 1, F.col("mix.copies").cast("int")
    )
    return planned_docs.withColumn("copy_no", F.explode(copy_numbers)).drop("mix")
