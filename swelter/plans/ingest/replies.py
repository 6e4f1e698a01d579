"""Tables derived from saved weather service responses. None of them requires a join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.wire import LABEL_FIELDS, READINGS
from swelter.operators.responses import (
    explode_catalog_entries,
    is_usable,
    parse_daily_responses,
    parse_responses,
    summary_column,
)
from swelter.sinks.output import JobOutput, as_rejects
from swelter.sources.tables import read_table
from swelter.workspace import checkpoint


def read_station_catalog(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return one row per entry in the saved catalog responses. Failed responses are rejected."""
    responses = read_catalog_responses(spark, data_dir)
    JobOutput(spark, output, "read_station_catalog").rejects.append(
        failed_catalog_calls_as_rejects(responses)
    )
    return explode_catalog_entries(responses)


def read_daily_responses(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Explode saved daily responses into typed rows and write them partitioned by request day."""
    responses = parse_responses(read_table(spark, data_dir, "daily_responses"))
    summaries = responses.select(
        "*", F.posexplode("elements").alias("element_pos", "fields")
    ).select(
        "response_id",
        "element_pos",
        "station_code",
        "request_day",
        *map(summary_column, (*LABEL_FIELDS, *READINGS)),
    )
    job = JobOutput(spark, output, "read_daily_responses")
    return job.table("summaries", partition_by="request_day").replace(summaries)


def fetch_failures(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return failed catalog and daily calls with their reasons; write the bodies to the rejects."""
    calls = read_saved_calls(spark, data_dir).drop("request_day", "fetched_at")
    failures = checkpoint(calls.where(~is_usable()))
    rejects = as_rejects(failures, F.col("stage"), "call_id", "body")
    JobOutput(spark, output, "fetch_failures").rejects.append(rejects)
    return failures.select(
        "stage", "call_id", "run_id", "station_code", "http_status", "reason"
    )


def read_catalog_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_responses(read_table(spark, data_dir, "catalog_responses"))


def daily_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_daily_responses(read_table(spark, data_dir, "daily_responses"))


def read_saved_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the catalog and daily calls, each with its ``stage`` and any failure ``reason``."""
    catalog_calls = read_catalog_responses(spark, data_dir).withColumnRenamed(
        "catalog_response_id", "call_id"
    )
    daily_calls = daily_replies(spark, data_dir).withColumnRenamed(
        "response_id", "call_id"
    )
    return (
        catalog_calls.withColumn("stage", F.lit("catalog"))
        .unionByName(
            daily_calls.withColumn("stage", F.lit("daily")), allowMissingColumns=True
        )
        .drop("elements", "fields")
    )


def failed_catalog_calls_as_rejects(responses: DataFrame) -> DataFrame:
    return as_rejects(responses, "catalog", "catalog_response_id", "body")
