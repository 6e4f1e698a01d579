"""End-to-end ingestion and delivery, connected by a record stream in the output folder."""

from pyspark.sql import DataFrame, SparkSession

from swelter.operators.stations import DEFAULT_STATE
from swelter.plans.ingest import saved
from swelter.sinks.dashboard import DashboardSink
from swelter.sinks.output import JobOutput
from swelter.sinks.record_stream import FolderStream
from swelter.sources.tables import read_table
from swelter.streaming.delivery import deliver_stream
from swelter.streaming.retries import read_deliveries


def catalog_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    dashboard: DashboardSink = DashboardSink(),
    output: str | None = None,
) -> DataFrame:
    """Publish the records of all saved runs, read them back as a stream and deliver them.

    Returns the delivery outcome of each published record. Both stages write to the same rejects
    table. When restarted with the same ``output``, it publishes and posts only new records.
    """
    delivery_output = JobOutput(
        spark, output, dashboard.job_name("catalog_to_dashboard")
    )
    stream = FolderStream(
        JobOutput(spark, delivery_output.root, saved.JOB_NAME), skip_published=True
    )
    saved.ingest_daily_observations(
        spark, data_dir, state=state, output=delivery_output.root, stream=stream
    )
    routes_df = read_table(spark, data_dir, "routes")
    deliver_stream(
        stream.read_stream(), routes_df, dashboard, delivery_output, interval=None
    )
    deliveries_df = read_deliveries(delivery_output)
    return deliveries_df.select(
        "station_code", "obs_date", "outcome", "heat_index", "alert"
    )
