"""Archive a record stream to Parquet before the stream service expires its records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from swelter.sinks.output import JobOutput
from swelter.sinks.tables import BatchLog
from swelter.sources.tables import stream_table
from swelter.streaming.queries import start_query, await_queries


def archive_stream_records(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None
) -> DataFrame:
    """Stream the records folder and copy each record to the output, unchanged and exactly once."""
    job_output = JobOutput(spark, output, "archive_stream_records")
    await_queries(
        start_archiving(
            stream_table(spark, data_dir, "stream_records"), job_output, interval
        )
    )
    return read_archived_records(job_output)


def start_archiving(
    records: DataFrame, output: JobOutput, interval: str | None = None
) -> StreamingQuery:
    """Write each record unchanged and exactly once, using the ``stream_records`` schema."""
    return start_query(records, _archive_log(output).append, output, interval)


def read_archived_records(output: JobOutput) -> DataFrame:
    return _archive_log(output).read().drop("batch_id")


def _archive_log(output: JobOutput) -> BatchLog:
    return output.table_log("stream_records")
