"""Republishing of summaries that were fetched but never reached the stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.operators.records import decode_records
from swelter.operators.responses import (
    is_usable,
    parse_daily_responses,
    summary_column,
    summary_record,
)
from swelter.operators.stations import filter_valid_dates
from swelter.plans.ingest.replies import daily_replies
from swelter.sinks.output import JobOutput
from swelter.sinks.record_stream import FolderStream, RecordStream, publish_or_raise
from swelter.sources.tables import read_table
from swelter.workspace import checkpoint


def republish_lost_records(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stream: RecordStream | None = None,
) -> DataFrame:
    """Rebuild and publish a record for each fetched station-day with no valid stream record."""
    decoded = decode_records(read_table(spark, data_dir, "stream_records"))
    lost_ids = find_lost_response_ids(daily_replies(spark, data_dir), decoded)
    responses = read_table(spark, data_dir, "daily_responses").join(
        lost_ids, "response_id", "semi"
    )
    rebuilt = checkpoint(
        parse_daily_responses(responses).select(
            "station_code",
            "request_day",
            "response_id",
            summary_column("temp_mean"),
            summary_column("humidity"),
            summary_record().alias("value"),
        )
    )
    job = JobOutput(spark, output, "republish_lost_records")
    records = rebuilt.select(
        F.col("response_id").alias("source_id"), "station_code", "value"
    )
    publish_or_raise(stream or FolderStream(job), records, job)
    return rebuilt


def find_lost_response_ids(responses: DataFrame, decoded: DataFrame) -> DataFrame:
    """Return the ID of the first usable response for each station-day with no accepted record.

    Only keys are shuffled; the bodies of the few lost responses are looked up afterwards.
    """
    fetched = responses.where(is_usable()).select(
        "station_code", "request_day", "response_id"
    )
    streamed = filter_valid_dates(decoded).select(
        "station_code", F.col("obs_day").alias("request_day")
    )
    return (
        fetched.unionByName(streamed, allowMissingColumns=True)
        .groupBy("station_code", "request_day")
        .agg(
            F.min("response_id").alias("response_id"),
            F.bool_and(F.col("response_id").isNotNull()).alias("never_arrived"),
        )
        .where("never_arrived")
        .select("response_id")
    )
