"""Redelivery backlog of records that the dashboard never confirmed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.wire import is_success
from swelter.operators.records import enrich_records, is_accepted
from swelter.sources.tables import read_table
from swelter.workspace import checkpoint


def redelivery_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliverable records that have no successful post, with their attempt counts.

    A record is flagged ``overtaken`` if a later record for its station was delivered. Resending it
    would overwrite the dashboard with stale data.
    """
    enriched = enrich_records(read_table(spark, data_dir, "stream_records"))
    routes = read_table(spark, data_dir, "routes")
    deliverable = enriched.where(is_accepted()).join(routes, "station_code", "semi")
    return find_unconfirmed_records(
        deliverable, read_table(spark, data_dir, "telemetry_posts")
    )


def find_unconfirmed_records(deliverable: DataFrame, posts: DataFrame) -> DataFrame:
    attempts = (
        posts.where(F.col("sequence_no").isNotNull())
        .select("sequence_no", "post_id", "posted_at", "http_status")
        .distinct()
        .groupBy("sequence_no")
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or(is_success(F.col("http_status"))).alias("confirmed"),
            F.max(F.struct("posted_at", "post_id", "http_status")).alias("last_post"),
        )
    )
    records = deliverable.select("sequence_no", "station_code", "alert")
    statuses = checkpoint(records.join(attempts, "sequence_no", "left"))
    confirmed = F.col("confirmed").eqNullSafe(True)
    # Checkpoint: Spark can't split a hot station's partition when joining directly to an aggregate.
    latest_confirmed = checkpoint(
        statuses.where(confirmed)
        .groupBy("station_code")
        .agg(F.max("sequence_no").alias("newest"))
    )
    return (
        statuses.where(~confirmed)
        .join(latest_confirmed, "station_code", "left")
        .select(
            "sequence_no",
            "station_code",
            "alert",
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
            F.col("last_post.posted_at").alias("last_posted_at"),
            F.col("last_post.http_status").alias("last_status"),
            (F.col("newest") > F.col("sequence_no"))
            .eqNullSafe(True)
            .alias("overtaken"),
        )
    )
