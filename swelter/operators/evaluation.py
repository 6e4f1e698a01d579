"""Helpers that avoid building or evaluating expensive column expressions more than once."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns like ``withColumns``, but evaluate each only once per row.

    Predicate pushdown inlines projected expressions into filters. A filter on a parsed field would
    re-parse the JSON for each reference, and one on the alert would contain hundreds of copies of
    the heat formula. Spark can't push down filters on a generator's output, so the columns pass
    through a single-row generator. Filters on other columns are still pushed down to the scan.
    """
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return (
        df.withColumn("computed", struct_col)
        .drop(*columns)
        .selectExpr("* EXCEPT (computed)", "inline(array(computed))")
    )


def built_once(build: Callable) -> Callable:
    """Memoize the column expressions that ``build`` returns, per Spark context.

    Each column operation makes several JVM calls, so the heat formula takes about a second to
    build. That is too slow to repeat in every micro-batch.
    """
    cached_build = lru_cache(maxsize=8)(lambda sc, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))
