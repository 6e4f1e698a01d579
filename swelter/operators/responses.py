"""Parsing weather service responses, given as ``http_status`` and ``body`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swelter.functions import wire
from swelter.operators.json_text import with_parsed_json

BODY_SCHEMA = f"array<{wire.JSON_OBJECT}>"


def is_usable() -> Column:
    return F.col("reason").isNull()


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response body into ``elements``, or add the failure ``reason``.

    The reasons are no_reply, http_error and bad_body. Elements that are not objects become null.
    """
    status = F.col("http_status")
    body = F.when(wire.is_success(status), F.col("body"))
    reason = (
        F.when(status.isNull(), "no_reply")
        .when(~wire.is_success(status), "http_error")
        .when(F.col("elements").isNull(), "bad_body")
    )
    return with_parsed_json(responses, "elements", body, BODY_SCHEMA).withColumn(
        "reason", reason
    )


def parse_daily_responses(responses: DataFrame) -> DataFrame:
    """Add the ``fields`` of each response's first element, which is the daily summary.

    ``reason`` is empty_response if the array is empty or its first element is not an object.
    """
    empty_reason = F.when(F.col("fields").isNull(), "empty_response")
    return (
        parse_responses(responses)
        .withColumn("fields", F.get("elements", 0))
        .withColumn("reason", F.coalesce("reason", empty_reason))
        .drop("elements")
    )


def explode_catalog_entries(parsed: DataFrame) -> DataFrame:
    """Explode parsed catalog responses into one row per entry, dropping failed responses."""
    return _explode_entries(parsed, F.posexplode("elements"))


def explode_catalog_outcomes(parsed: DataFrame) -> DataFrame:
    """Explode catalog entries, keeping one row with a null entry per empty or failed response.

    A failed response keeps its ``reason`` and ``body``.
    """
    with_error_body = parsed.withColumn("body", F.when(~is_usable(), F.col("body")))
    return _explode_entries(
        with_error_body, F.posexplode_outer("elements"), "reason", "body"
    )


def _explode_entries(
    parsed: DataFrame, explode_expr: Column, *extra_cols: str
) -> DataFrame:
    return parsed.select("*", explode_expr.alias("entry_pos", "fields")).select(
        "catalog_response_id",
        "entry_pos",
        "run_id",
        "station_type",
        *extra_cols,
        *(
            wire.json_string(F.col("fields")[field_name]).alias(column)
            for column, field_name in wire.CATALOG_FIELDS.items()
        ),
    )


def summary_column(name: str) -> Column:
    """Extract a typed summary column from ``fields``; null if absent or of the wrong type."""
    parse = wire.json_number if name in wire.MEASUREMENT_FIELDS else wire.json_string
    return parse(F.col("fields")[wire.SUMMARY_FIELDS[name]]).alias(name)


def summary_record() -> Column:
    """Encode the summary in ``fields`` as a stream record; null if there is no summary."""
    fields = F.col("fields")
    record = wire.encode_record(F.col("station_code"), wire.summary_from_fields(fields))
    return F.when(fields.isNotNull(), record)
