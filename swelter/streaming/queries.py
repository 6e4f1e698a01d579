"""Helpers for running streaming queries that store their checkpoints alongside their output."""

import json
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swelter.sinks.output import JobOutput
from swelter.sinks.tables import repartition_for_write
from swelter.storage import Storage
from swelter.workspace import cached, checkpoint, new_folder_path

BatchHandler = Callable[[DataFrame, int], None]

# Maximum records per core that an ordered query passes to its batch handler in one call.
RECORDS_PER_CORE = 1_000_000

# State that can never be evicted must be stored on disk rather than on the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = threading.Lock()


def start_query(
    df: DataFrame, handle_batch: BatchHandler, output: JobOutput, interval: str | None
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``handle_batch``.

    Batches trigger every ``interval``, such as "1 second". If it is unset, the query processes the
    available data and stops. After a failure, the last batch is replayed with the same batch ID.
    """
    checkpoint_dir = output.path("checkpoint")
    storage = Storage(output.spark)
    if storage.exists(output.path("")) and not storage.exists(checkpoint_dir):
        # Batch IDs would restart at 0, and new batches would be skipped as already written.
        raise FileExistsError(f"{output.path('')} holds output but no saved position")
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint_dir}/main")
        .trigger(**trigger)
        .foreachBatch(handle_batch)
        .start()
    )


def start_ordered_query(
    records: DataFrame,
    handle_batch: BatchHandler,
    output: JobOutput,
    interval: str | None,
) -> StreamingQuery:
    """Like :func:`start_query`, but process a backlog in ascending ranges of ``sequence_no``.

    Each range has its own batch ID, and empty batches are skipped. Range boundaries are persisted
    before the first range is processed, so a restart resumes from the range that failed.
    """
    storage = Storage(output.spark)
    ranges_dir = output.path("checkpoint/ranges")

    def load_plan(batch_id: int) -> dict:
        return json.loads(storage.read_text(f"{ranges_dir}/{batch_id}.json"))

    def handle_in_ranges(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            if not storage.exists(f"{ranges_dir}/{batch_id}.json"):
                previous = (
                    load_plan(batch_id - 1) if batch_id else {"first_id": 0, "ends": []}
                )
                plan = {
                    "first_id": previous["first_id"] + len(previous["ends"]),
                    "ends": _compute_range_ends(batch),
                }
                storage.publish_text(f"{ranges_dir}/{batch_id}.json", json.dumps(plan))
            plan = load_plan(batch_id)
            if len(plan["ends"]) == 1:
                handle_batch(batch, plan["first_id"])
            elif plan["ends"]:
                for range_id, range_df in enumerate(
                    _cut(batch, plan["ends"]), plan["first_id"]
                ):
                    if not storage.exists(f"{ranges_dir}/{range_id}.done"):
                        handle_batch(range_df, range_id)
                        storage.publish_text(f"{ranges_dir}/{range_id}.done", "")

    return start_query(records, handle_in_ranges, output, interval)


def start_stateful_query(
    df: DataFrame, handle_batch: BatchHandler, output: JobOutput, interval: str | None
) -> StreamingQuery:
    """Like :func:`start_query`, but for queries that use Spark's state store."""

    def materialize_and_handle(batch: DataFrame, batch_id: int) -> None:
        # State is only committed when the batch is evaluated, so force it even if output exists.
        handle_batch(checkpoint(batch), batch_id)

    with _SETTINGS_LOCK, _state_store_defaults(df.sparkSession):
        return start_query(df, materialize_and_handle, output, interval)


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def _compute_range_ends(records: DataFrame) -> list[int]:
    """Return the inclusive upper bound of each ``sequence_no`` range."""
    count, max_sequence_no = records.agg(F.count("*"), F.max("sequence_no")).first()
    cores = records.sparkSession.sparkContext.defaultParallelism
    num_ranges = ceil(count / (cores * RECORDS_PER_CORE))
    if num_ranges <= 1:
        return [max_sequence_no] * num_ranges
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    bounds = records.agg(
        F.percentile_approx("sequence_no", quantiles, 100 * num_ranges)
    ).first()[0]
    return sorted({*bounds, max_sequence_no})


def _cut(records: DataFrame, ends: list[int]) -> list[DataFrame]:
    """Split records by range, staged in shared storage so each range scans only its partition."""
    spark = records.sparkSession
    staging_dir = new_folder_path(records.sparkSession, "backlog")
    range_no = F.size(F.filter(F.lit(ends), lambda end: end < F.col("sequence_no")))
    partitioned = repartition_for_write(
        records.withColumn("range_no", range_no), "range_no"
    )
    partitioned.write.partitionBy("range_no").parquet(staging_dir)
    reader = spark.read.schema(records.schema)
    return [reader.parquet(f"{staging_dir}/range_no={i}") for i in range(len(ends))]


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so a query inherits them at startup."""
    # The state partition count is fixed on the first run, so size it to the cluster rather than
    # using Spark's default of 200.
    partition_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    missing_conf = {
        key: value
        for key, value in (STATE_STORE_SETTINGS | partition_conf).items()
        if spark.conf.get(key, None) is None
    }
    try:
        for key, value in missing_conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in missing_conf:
            spark.conf.unset(key)
