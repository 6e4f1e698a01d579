"""Validation and routing of stored stream records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.numbers import finite_or_null
from swelter.functions.wire import READINGS
from swelter.operators.records import (
    decode_records,
    enrich_records,
    is_accepted,
    rejected_value,
)
from swelter.operators.routing import route_records, validate_routes
from swelter.plans.enrichment.delivery import undelivered_as_rejects
from swelter.sinks.dashboard import PLACEHOLDER_DASHBOARD_URL
from swelter.sinks.output import JobOutput, as_rejects
from swelter.sources.tables import read_table
from swelter.workspace import checkpoint


def validate_stream_records(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return each record's station and typed fields, or the reason it was rejected."""
    decoded = checkpoint(
        decode_records(read_table(spark, data_dir, "stream_records")).select(
            "sequence_no",
            "station_code",
            "reason",
            "obs_date",
            "station_name",
            *(finite_or_null(F.col(name)).alias(name) for name in READINGS),
            rejected_value(),
        )
    )
    rejects = as_rejects(decoded, "decode", "sequence_no")
    JobOutput(spark, output, "validate_stream_records").rejects.append(rejects)
    return decoded.drop("value")


def telemetry_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    base_url: str = PLACEHOLDER_DASHBOARD_URL,
    output: str | None = None,
) -> DataFrame:
    """Build the dashboard request for each valid record whose station has a device.

    All other records are rejected. The URLs contain device tokens, so they are never persisted.
    """
    routes = validate_routes(read_table(spark, data_dir, "routes"))
    enriched = enrich_records(read_table(spark, data_dir, "stream_records"))
    enriched = enriched.withColumn("field_count", F.size("enriched_fields"))
    routed = checkpoint(
        route_records(enriched, routes, base_url).select(
            "sequence_no",
            "station_code",
            "reason",
            F.when(is_accepted(), F.col("body")).alias("body"),
            "field_count",
            "alert",
            rejected_value(),
        )
    )
    JobOutput(spark, output, "telemetry_requests").rejects.append(
        undelivered_as_rejects(routed)
    )
    return route_records(routed.where(is_accepted()), routes, base_url).select(
        "sequence_no", "station_code", "url", "body", "field_count", "alert"
    )
