"""Consumer steps that parse, enrich and deliver stream records to the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions import wire
from swelter.operators.records import (
    decode_records,
    enrich_records,
    is_accepted,
    parse_envelopes,
)
from swelter.operators.responses import summary_column
from swelter.operators.routing import route_records, validate_routes
from swelter.plans.enrichment.delivery import deliver_records
from swelter.sinks.console import first_records
from swelter.sinks.dashboard import PLACEHOLDER_DASHBOARD_URL, DashboardSink
from swelter.sinks.output import JobOutput
from swelter.sources.tables import read_table

ID_COLUMNS = ("sequence_no", "station_code")


def cast_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the measurements of every parsed record, including records that are rejected later.

    Non-numeric values become null.
    """
    parsed = parse_envelopes(_read_stream_records(spark, data_dir)).where(is_accepted())
    return parsed.select(*ID_COLUMNS, *map(summary_column, wire.READINGS))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's six summary fields as strings: N/A for a JSON null, null if absent."""
    parsed = parse_envelopes(_read_stream_records(spark, data_dir)).where(is_accepted())
    string_cols = (
        F.col("fields")[field_name].cast("string").alias(col_name)
        for col_name, field_name in wire.SUMMARY_FIELDS.items()
    )
    return parsed.withColumn("fields", wire.fill_nulls(F.col("fields"))).select(
        *ID_COLUMNS, *string_cols
    )


def encode_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched JSON of each valid record, computed as a batch."""
    enriched = enrich_records(_read_stream_records(spark, data_dir))
    return enriched.where(is_accepted()).select(*ID_COLUMNS, "enriched")


def preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten stream records, both raw and enriched."""
    records = first_records(read_table(spark, data_dir, "stream_records"))
    return enrich_records(records).select("sequence_no", "value", "enriched")


def route_to_device(
    spark: SparkSession, data_dir: str, *, base_url: str = PLACEHOLDER_DASHBOARD_URL
) -> DataFrame:
    """Return each record's destination URL or rejection reason, without posting it."""
    routes = validate_routes(read_table(spark, data_dir, "routes"))
    routed = route_records(
        decode_records(_read_stream_records(spark, data_dir)), routes, base_url
    )
    return routed.select(*ID_COLUMNS, "url", "reason")


def send_telemetry(
    spark: SparkSession,
    data_dir: str,
    *,
    dashboard: DashboardSink = DashboardSink(),
    output: str | None = None,
) -> DataFrame:
    """Post all stored records to the dashboard as one batch and return their delivery outcomes."""
    routes = validate_routes(read_table(spark, data_dir, "routes"))
    job_output = JobOutput(spark, output, "send_telemetry")
    delivery_log = deliver_records(
        _read_stream_records(spark, data_dir), routes, dashboard, job_output
    )
    return delivery_log.select(*ID_COLUMNS, "attempts", "http_status", "outcome")


def _read_stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stream_records")
