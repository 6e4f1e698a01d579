"""The gateway's post log, appended in small batches and compacted into daily partitions.

::

    <log>/batch_id=N    one appended batch
    <log>/_days         a versioned table partitioned by UTC day

Each version of the daily table also records the last batch ID it includes. Committing that one
small file therefore atomically publishes the new partitions and supersedes their batches, and a
compaction that fails before the commit has no effect. One job may append while another compacts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.dates import utc_day
from swelter.sinks.tables import BatchLog, VersionedTable
from swelter.sources.tables import SCHEMAS

POST_SCHEMA = SCHEMAS["telemetry_posts"]


def compact_post_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Compact a post log's small batches into daily partitions and return all its posts."""
    post_log = PostLog(spark, log_dir)
    post_log.compact()
    return post_log.read().select(
        "post_id", "post_day", "sequence_no", "posted_at", "http_status", "latency_ms"
    )


class PostLog:
    """A log of posts. Rows sharing a ``post_id`` must be exact duplicates and count as one post."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._batches = BatchLog(spark, self.path, POST_SCHEMA)
        self._days = VersionedTable(
            spark,
            f"{self.path}/_days",
            partition_by="post_day",
            sort_by=["posted_at"],
            schema=f"{POST_SCHEMA}, post_day date",
        )

    def append(self, posts: DataFrame, batch_by: str | None = None) -> None:
        """Append the posts as a single batch, or one batch per value of the ``batch_by`` column."""
        # Compacted batches may have been expired, and their IDs must not be reused.
        batch_id = max(self._batches.last_batch_id(), self._days.last_batch_id()) + 1
        if batch_by is None:
            self._batches.append(posts, batch_id)
        else:
            self._batches.append_many(posts, batch_by, batch_id)

    def read(self) -> DataFrame:
        """Return deduplicated posts with their ``post_day``. Filtering on it prunes partitions."""
        # Read the batch ID first, so a concurrent compaction can duplicate posts but not drop them.
        compacted_id = self._days.last_batch_id()
        compacted = self._days.read()
        if self._batches.last_batch_id() <= compacted_id:
            return compacted
        new_posts = _with_day(self._batches.read(after=compacted_id))
        has_new_posts = F.col("post_day").isin(
            new_posts.agg(F.collect_set("post_day")).first()[0]
        )
        return compacted.where(~has_new_posts).union(
            compacted.where(has_new_posts).unionByName(new_posts).distinct()
        )

    def compact(self) -> None:
        """Rewrite the partitions that have new batches. Concurrent appends wait for a later run."""
        compacted_id = self._days.last_batch_id()
        latest_id = self._batches.last_batch_id()
        if compacted_id < latest_id:
            batches = self._batches.read(after=compacted_id).where(
                F.col("batch_id") <= latest_id
            )
            self._days.merge(
                _with_day(batches), lambda posts: posts.distinct(), batch_id=latest_id
            )

    def unused_folders(self) -> list[str]:
        """List obsolete batch and partition folders for a retention job to expire.

        Call this only between compactions.
        """
        compacted_folders = self._batches.folders_through(self._days.last_batch_id())
        return compacted_folders + self._days.unused_folders()


def _with_day(batches: DataFrame) -> DataFrame:
    return batches.drop("batch_id").withColumn("post_day", utc_day(F.col("posted_at")))
