"""Backfill the dashboard from the full archive, in date order for each station."""

from dataclasses import replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swelter.operators.lookup import broadcast_if_small
from swelter.operators.selection import first_per_key, pre_aggregate_skewed_groups
from swelter.operators.stations import filter_valid_dates
from swelter.plans.enrichment.delivery import SUPERSEDED
from swelter.plans.history.station_days import undated_as_rejects
from swelter.plans.ingest.stored import with_stream_record
from swelter.sinks.dashboard import DELIVERED, DashboardSink
from swelter.sinks.output import JobOutput, as_rejects
from swelter.sinks.record_stream import FolderStream
from swelter.sources.tables import read_table
from swelter.streaming.delivery import deliver_stream
from swelter.streaming.retries import read_deliveries

# Small enough for a task to sort in memory, and for a batch of one file per core to be processed
# without splitting it into ranges.
RECORDS_PER_TASK = 800_000

_RECORD_KEY = ["station_code", "source_id"]


def replay_history_in_order(
    spark: SparkSession,
    data_dir: str,
    *,
    shards: int = 16,
    dashboard: DashboardSink = DashboardSink(),
    output: str | None = None,
) -> DataFrame:
    """Publish and deliver every station-day, oldest first, so each device ends on its latest alert.

    Returns each record's outcome and its position within its station, both in shard order and in
    the order the dashboard accepted it. When rerun with the same ``output``, the job skips records
    it has already published or posted.

    A station has one record per day, so the number of days bounds its request queue and the size
    of its window partitions.
    """
    delivery_output = JobOutput(
        spark, output, dashboard.job_name("replay_history_in_order")
    )
    publish_output = JobOutput(spark, delivery_output.root, "publish_history")
    stream = FolderStream(publish_output, shards=shards)
    ordered_sink = replace(
        dashboard, policy=replace(dashboard.policy, in_station_order=True)
    )
    routes = broadcast_if_small(read_table(spark, data_dir, "routes"))
    # Only files from the same publish call can be read in any order, so deliver earlier ones first.
    if not stream.places().isEmpty():
        deliver_stream(
            stream.read_stream(), routes, ordered_sink, delivery_output, interval=None
        )
    publish_history(read_table(spark, data_dir, "observations"), stream, publish_output)
    records = stream.read_stream(files_per_batch=spark.sparkContext.defaultParallelism)
    deliver_stream(records, routes, ordered_sink, delivery_output, interval=None)
    return _observed_order(stream.places(), read_deliveries(delivery_output))


def publish_history(
    observations: DataFrame, stream: FolderStream, output: JobOutput
) -> None:
    """Publish the first summary of each station-day not yet in the stream, in date order.

    Observations without a valid date are rejected. Late-arriving days are also rejected if a later
    day was already published for the station, as they would overwrite newer dashboard data.
    """
    epoch_day = F.unix_date("obs_day").cast("bigint")
    versions = (
        filter_valid_dates(observations)
        .withColumn("source_id", epoch_day)
        .drop("obs_day")
    )
    # Match the stream's file partitioning, so deduplication and publishing share one shuffle.
    num_partitions = _choose_partition_count(observations)
    pre_aggregated = pre_aggregate_skewed_groups(
        versions, "station_code", _first_versions
    )
    deduplicated = _first_versions(
        pre_aggregated.repartition(num_partitions, "station_code")
    )
    published = stream.places()
    latest_published = published.groupBy("station_code").agg(
        F.max("source_id").alias("newest")
    )
    days = deduplicated.join(latest_published, "station_code", "left")
    late = days.where(F.col("source_id") < F.col("newest")).join(
        published, _RECORD_KEY, "anti"
    )
    late = with_stream_record(late).withColumn("reason", F.lit(SUPERSEDED))
    rejects = undated_as_rejects(observations).union(
        as_rejects(late, "publish", "response_pos")
    )
    output.rejects.append(
        rejects.distinct().join(output.rejects.read(), "source_id", "anti")
    )
    is_new = F.col("newest").isNull() | (F.col("source_id") > F.col("newest"))
    stream.publish(with_stream_record(days.where(is_new)), files=num_partitions)


def _first_versions(versions: DataFrame) -> DataFrame:
    return first_per_key(versions, _RECORD_KEY, ["response_pos"])


def _choose_partition_count(df: DataFrame) -> int:
    """Return a partition count for the stored ``df``, rounded up to a multiple of the core count."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return cores * max(ceil(df.count() / (cores * RECORDS_PER_TASK)), 1)


def _with_deliveries(positions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Match each record to its delivery, sharing the shuffle by station needed for row numbering."""
    key_cols = ["station_code", "sequence_no"]
    outcomes = deliveries.select(
        *key_cols, "outcome", "answered_ns", "heat_index", "alert"
    )
    # The delivery log has no station code for records that failed to decode.
    undecoded = outcomes.where(F.col("station_code").isNull()).drop("station_code")
    with_station = positions.select(*key_cols).join(
        broadcast_if_small(undecoded), "sequence_no"
    )
    outcomes = outcomes.where(F.col("station_code").isNotNull()).unionByName(
        with_station
    )
    combined = positions.unionByName(outcomes, allowMissingColumns=True)
    return (
        combined.repartition(_choose_partition_count(positions), "station_code")
        .groupBy(*key_cols)
        .agg(
            *(
                F.max(name).alias(name)
                for name in combined.columns
                if name not in key_cols
            )
        )
    )


def _observed_order(positions: DataFrame, deliveries: DataFrame) -> DataFrame:
    window = Window.partitionBy("station_code")
    is_delivered = F.col("outcome") == DELIVERED
    delivered_count = F.count_if(is_delivered).over(
        window.orderBy("answered_ns", "sequence_no")
    )
    return _with_deliveries(positions, deliveries).select(
        "station_code",
        F.date_from_unix_date(F.col("source_id").cast("int")).alias("obs_day"),
        "shard_id",
        F.row_number().over(window.orderBy("sequence_no")).alias("stream_no"),
        "outcome",
        F.when(is_delivered, delivered_count).cast("int").alias("received_no"),
        "heat_index",
        "alert",
    )
