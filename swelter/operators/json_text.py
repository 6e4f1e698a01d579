"""Strict parsing of JSON text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swelter.operators.evaluation import with_columns_evaluated_once


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, data_type: str
) -> DataFrame:
    """Parse ``text`` into ``output_col``; null unless it is exactly one JSON value of ``data_type``.

    Nested values of the wrong type, such as a number in an array of objects, become null without
    affecting the rest.

    Spark's parser stops after the first value and would accept ``{} junk``. To detect trailing
    content, the text is wrapped in an array, followed by its hash as a sentinel. The sentinel is
    the second element only if the text contained exactly one value.

    Duplicate keys resolve to their last value. Spark only supports this through a session config,
    so it is enabled here regardless of how the session was created.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    is_single_value = F.try_variant_get("sealed", "$[1]", "bigint") == sentinel
    value = F.when(is_single_value, F.try_variant_get("sealed", "$[0]", data_type))
    parsed = df.withColumn("sealed", F.try_parse_json(wrapped_json))
    return with_columns_evaluated_once(parsed, **{output_col: value}).drop("sealed")
