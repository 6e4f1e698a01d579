"""Jobs that connect to the live weather service, Kinesis stream and dashboard."""

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from swelter.connectors.aws import MILLIS_PER_TASK, AwsDataStream
from swelter.connectors.web import HttpWeatherService
from swelter.functions.dates import SERVICE_TIME_ZONE
from swelter.operators.enrich import HeatRules
from swelter.operators.stations import DEFAULT_STATE, STATION_TYPES
from swelter.plans.ingest.catalogs import fetch_catalog_pages
from swelter.plans.ingest.live import ingest_from_service
from swelter.sinks.dashboard import DashboardSink
from swelter.sinks.output import JobOutput
from swelter.sinks.record_stream import RecordStream
from swelter.sources.sharded_stream import read_shards
from swelter.sources.tables import read_table
from swelter.streaming.archive import start_archiving
from swelter.streaming.delivery import DEFAULT_TRIGGER_INTERVAL, deliver_stream
from swelter.streaming.queries import await_queries

__all__ = ["archive", "catalogs", "deliver", "ingest"]


def ingest(
    spark: SparkSession,
    service_url: str,
    *,
    output: str,
    stream: RecordStream | None = None,
    run_time: datetime | None = None,
    state: str = DEFAULT_STATE,
    station_types: Sequence[str] = STATION_TYPES,
    time_zone: str = SERVICE_TIME_ZONE,
    max_in_flight: int | None = None,
) -> DataFrame:
    """Fetch and publish yesterday's weather service summaries, and return the rejected records."""
    return ingest_from_service(
        partial(HttpWeatherService, service_url),
        JobOutput(spark, output, "ingest"),
        run_time or datetime.now(timezone.utc),
        state=state,
        station_types=station_types,
        time_zone=time_zone,
        stream=stream,
        max_in_flight=max_in_flight,
    )


def catalogs(
    spark: SparkSession,
    service_url: str,
    *,
    data_dir: str,
    output: str,
    state: str = DEFAULT_STATE,
    station_types: Sequence[str] = STATION_TYPES,
    max_in_flight: int | None = None,
) -> DataFrame:
    """Fetch the station catalogs for the runs in ``data_dir`` that have none saved yet."""
    return fetch_catalog_pages(
        read_table(spark, data_dir, "ingest_runs"),
        partial(HttpWeatherService, service_url),
        JobOutput(spark, output, "catalogs"),
        state=state,
        station_types=station_types,
        max_in_flight=max_in_flight,
    )


def deliver(
    spark: SparkSession,
    application: str,
    stream: str,
    endpoint: str,
    region: str,
    *,
    data_dir: str,
    output: str,
    dashboard: DashboardSink,
    corrected_formula: bool = False,
    gapless_bands: bool = False,
    interval: str = DEFAULT_TRIGGER_INTERVAL,
) -> None:
    """Consume a Kinesis stream and post each enriched record to the dashboard until stopped.

    Routes are read from ``data_dir``. A new ``application`` starts from the latest offsets.
    """
    client_factory = partial(AwsDataStream, stream, region, endpoint)
    records = read_shards(spark, client_factory, max_positions_per_task=MILLIS_PER_TASK)
    routes = read_table(spark, data_dir, "routes")
    job_output = JobOutput(spark, output, dashboard.job_name(application))
    rules = HeatRules(corrected_formula, gapless_bands)
    deliver_stream(records, routes, dashboard, job_output, interval, rules)


def archive(
    spark: SparkSession,
    application: str,
    stream: str,
    endpoint: str,
    region: str,
    *,
    output: str,
    interval: str = "1 minute",
) -> None:
    """Archive a Kinesis stream to Parquet from its earliest record, for jobs that read tables."""
    client_factory = partial(AwsDataStream, stream, region, endpoint)
    records = read_shards(
        spark, client_factory, max_positions_per_task=MILLIS_PER_TASK, from_oldest=True
    )
    await_queries(
        start_archiving(records, JobOutput(spark, output, application), interval)
    )
