"""Dashboard device downtime per station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.dates import HOUR_SECONDS, seconds_between
from swelter.operators.running import with_preceding_max
from swelter.sources.tables import read_table
from swelter.workspace import checkpoint


def device_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outage count and downtime hours for each station whose device had outages.

    Overlapping time is counted once. Ongoing outages are capped at the latest timestamp in the log.
    """
    downtime = compute_device_downtime(read_table(spark, data_dir, "device_outages"))
    # Checkpoint: Spark can't split a skewed token's partition when joining directly to an aggregate.
    routed = read_table(spark, data_dir, "routes").join(
        checkpoint(downtime), "device_token"
    )
    return routed.drop("device_token")


def compute_device_downtime(outages: DataFrame) -> DataFrame:
    """Sum downtime per device, excluding time already covered by an earlier outage."""
    log_end = outages.agg(F.max(F.greatest("started_at", "ended_at"))).scalar()
    start = F.col("started_at")
    end = F.col("until")
    prev_max_end = F.col("covered_until")
    intervals = with_preceding_max(
        outages.withColumn("until", F.coalesce("ended_at", log_end)),
        key="device_token",
        order=["started_at", "outage_id"],
        value="until",
        name="covered_until",
    )
    added_seconds = F.greatest(
        seconds_between(F.greatest(start, prev_max_end), end), F.lit(0.0)
    )
    return intervals.groupBy("device_token").agg(
        F.count("*").alias("outages"),
        F.count_if(prev_max_end.isNull() | (start > prev_max_end)).alias(
            "interruptions"
        ),
        (F.sum(added_seconds) / HOUR_SECONDS).alias("down_hours"),
        F.bool_or(F.col("ended_at").isNull()).alias("still_down"),
    )
