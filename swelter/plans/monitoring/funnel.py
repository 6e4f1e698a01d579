"""Funnel analysis of summaries lost between the weather service and the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.wire import is_success
from swelter.operators.records import decode_records
from swelter.operators.responses import is_usable
from swelter.operators.stations import filter_valid_dates
from swelter.plans.ingest.replies import daily_replies
from swelter.sources.tables import read_table


def delivery_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations requested, fetched, streamed, routed and confirmed for each day.

    A station counts at a stage only if it passed all earlier stages, so each drop-off can be
    attributed to a single stage.
    """
    return count_stages(
        daily_replies(spark, data_dir),
        decode_records(read_table(spark, data_dir, "stream_records")),
        read_table(spark, data_dir, "routes"),
        read_table(spark, data_dir, "telemetry_posts"),
    )


def count_stages(
    responses: DataFrame, decoded: DataFrame, routes: DataFrame, posts: DataFrame
) -> DataFrame:
    """Count stations per funnel stage and day, pre-aggregating by station-day to avoid skew."""
    successes = (
        posts.where(is_success(F.col("http_status"))).select("sequence_no").distinct()
    )
    records = (
        filter_valid_dates(decoded)
        .select("station_code", F.col("obs_day").alias("request_day"), "sequence_no")
        .join(successes.withColumn("posted", F.lit(True)), "sequence_no", "left")
    )
    station_days = (
        responses.select("station_code", "request_day", is_usable().alias("usable"))
        .unionByName(records, allowMissingColumns=True)
        .groupBy("station_code", "request_day")
        .agg(*(F.max(name).alias(name) for name in ("usable", "sequence_no", "posted")))
        .where(F.col("usable").isNotNull())
    )
    is_streamed = F.col("usable") & F.col("sequence_no").isNotNull()
    is_routed = is_streamed & F.col("device_token").isNotNull()
    return (
        station_days.join(routes, "station_code", "left")
        .groupBy("request_day")
        .agg(
            F.count("*").alias("asked"),
            F.count_if("usable").alias("fetched"),
            F.count_if(is_streamed).alias("streamed"),
            F.count_if(is_routed).alias("routed"),
            F.count_if(is_routed & F.col("posted")).alias("confirmed"),
        )
    )
