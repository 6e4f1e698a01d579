"""Confirm deliveries by matching the record stream against the gateway's streaming post log.

The two streams are unioned and merged into a table partitioned by arrival day. Each record's row
holds its earliest on-time post; a post whose record has not arrived yet is kept in a separate row.
Late-arriving posts therefore always count, and a batch rewrites only the affected partitions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swelter.functions.dates import utc_day
from swelter.functions.wire import is_success
from swelter.operators.records import decode_records, is_accepted
from swelter.sinks.output import JobOutput
from swelter.sinks.tables import VersionedTable
from swelter.sources.tables import stream_stored_records, stream_table
from swelter.streaming.queries import start_query, await_queries
from swelter.workspace import cached

CONFIRMATION_TIMEOUT = timedelta(minutes=10)
MERGE_KEY = ["arrival_day", "sequence_no"]
RECORD_COLUMNS = [*MERGE_KEY, "station_code", "arrived_at"]


def stream_delivery_confirmation(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None
) -> DataFrame:
    """Report whether each valid record reached the dashboard within ten minutes, and if so when."""
    job_output = JobOutput(spark, output, "stream_delivery_confirmation")
    records_df = stream_stored_records(spark, data_dir)
    posts_df = stream_table(spark, data_dir, "telemetry_posts")
    await_queries(start_confirmations(records_df, posts_df, job_output, interval))
    return read_confirmations(job_output)


def start_confirmations(
    records: DataFrame, posts: DataFrame, output: JobOutput, interval: str | None = None
) -> StreamingQuery:
    table = _matches_table(output)
    posted_at = F.col("posted_at")
    valid_df = decode_records(records).where(is_accepted())
    valid_df = valid_df.withColumn("arrival_day", utc_day(F.col("arrived_at"))).select(
        *RECORD_COLUMNS
    )
    # A post just after midnight may confirm a record from that day or the previous one.
    candidate_days = F.array_distinct(
        F.array(utc_day(posted_at - CONFIRMATION_TIMEOUT), utc_day(posted_at))
    )
    successes_df = posts.where(
        is_success(F.col("http_status")) & F.col("sequence_no").isNotNull()
    )
    successes_df = successes_df.select(
        F.explode(candidate_days).alias("arrival_day"), "sequence_no", "posted_at"
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            table.merge(batch_df, match_posts, batch_id)

    events = valid_df.unionByName(successes_df, allowMissingColumns=True)
    return start_query(events, merge_batch, output, interval)


def match_posts(events: DataFrame) -> DataFrame:
    """Join each record to its earliest on-time post, retaining posts that have no record yet."""
    arrived_at = F.col("arrived_at")
    posted_at = F.col("posted_at")
    records_df = events.where(arrived_at.isNotNull()).select(*RECORD_COLUMNS)
    posts_df = events.where(posted_at.isNotNull()).select(*MERGE_KEY, "posted_at")
    confirmed_at = F.when(
        posted_at.between(arrived_at, arrived_at + CONFIRMATION_TIMEOUT), posted_at
    )
    unmatched_posted_at = F.when(arrived_at.isNull(), posted_at).alias("waiting")
    return (
        posts_df.join(records_df, MERGE_KEY, "left")
        .unionByName(records_df, allowMissingColumns=True)
        .groupBy(*RECORD_COLUMNS, unmatched_posted_at)
        .agg(F.min(confirmed_at).alias("in_time"))
        .select(*RECORD_COLUMNS, F.coalesce("in_time", "waiting").alias("posted_at"))
    )


def read_confirmations(output: JobOutput) -> DataFrame:
    """Return one row per record with its confirmation status as of the latest batch."""
    records_df = _matches_table(output).read().where(F.col("arrived_at").isNotNull())
    return records_df.select(
        "sequence_no",
        "station_code",
        F.col("posted_at").alias("confirmed_at"),
        F.col("posted_at").isNotNull().alias("on_time"),
    )


def _matches_table(output: JobOutput) -> VersionedTable:
    return output.table(
        "matches",
        partition_by="arrival_day",
        schema=(
            "arrival_day date, sequence_no bigint, station_code string, arrived_at timestamp, "
            "posted_at timestamp"
        ),
    )
