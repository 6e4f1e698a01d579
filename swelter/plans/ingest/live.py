"""Ingest job for the live weather service.

Runs, responses and summaries are saved with the input tables' schemas, so the job's output
directory can serve as the data directory for the history, recovery and monitoring jobs.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swelter.functions.dates import SERVICE_TIME_ZONE
from swelter.functions.wire import SUMMARY_FIELDS, catalog_path, daily_path
from swelter.operators.responses import (
    explode_catalog_entries,
    is_usable,
    parse_daily_responses,
    parse_responses,
    summary_column,
    summary_record,
)
from swelter.operators.stations import DEFAULT_STATE, STATION_TYPES, in_state
from swelter.plans.ingest.replies import failed_catalog_calls_as_rejects
from swelter.plans.ingest.runs import target_day
from swelter.sinks.output import JobOutput, as_rejects, whole_rows_as_rejects
from swelter.sinks.record_stream import FolderStream, RecordStream
from swelter.sources.weather_service import WeatherClient, fetch

# Response IDs encode the run, catalog and entry, so they are unique and monotonically increasing.
_IDS_PER_CATALOG = 1 << 32
_IDS_PER_RUN = 1 << 40


def ingest_from_service(
    client_factory: Callable[[], WeatherClient],
    output: JobOutput,
    run_time: datetime,
    *,
    state: str = DEFAULT_STATE,
    station_types: Sequence[str] = STATION_TYPES,
    time_zone: str = SERVICE_TIME_ZONE,
    stream: RecordStream | None = None,
    max_in_flight: int | None = None,
) -> DataFrame:
    """Run one ingest: list the state's stations, fetch yesterday's summaries and publish them.

    Returns the run's rejects, after every record has been written.
    """
    day = target_day(run_time, time_zone)
    run_id = _start_run(output, run_time)
    calls = output.spark.createDataFrame(
        list(enumerate(station_types, start=run_id * _IDS_PER_RUN)),
        "catalog_response_id bigint, station_type string",
    )
    catalogs = fetch_catalogs(
        calls.withColumn("run_id", F.lit(run_id)), client_factory, output
    )
    catalog_no = F.col("catalog_response_id") % _IDS_PER_RUN
    catalog_pos = catalog_no * _IDS_PER_CATALOG + F.col("entry_pos")
    stations = in_state(explode_catalog_entries(catalogs), state).withColumn(
        "catalog_pos", catalog_pos
    )
    responses = fetch_summaries(
        stations, day, client_factory, output, run_id, max_in_flight
    )

    valid_responses = responses.where(is_usable())
    output.table_log("observations").append(
        valid_responses.withColumnRenamed("response_id", "response_pos").select(
            "response_pos",
            "station_code",
            "fetched_at",
            *map(summary_column, SUMMARY_FIELDS),
        )
    )
    records = valid_responses.select(
        F.col("response_id").alias("source_id"),
        "station_code",
        summary_record().alias("value"),
    )
    publish_failures = (stream or FolderStream(output)).publish(records)

    missing_code = stations.where(F.col("station_code").isNull())
    return output.rejects.append(
        failed_catalog_calls_as_rejects(catalogs)
        .union(
            whole_rows_as_rejects(
                missing_code, "catalog", "no_station_code", "catalog_response_id"
            )
        )
        .union(as_rejects(responses, "daily", "response_id", "body"))
        .union(as_rejects(publish_failures, "publish", "source_id"))
    )


def fetch_catalogs(
    calls: DataFrame,
    client_factory: Callable[[], WeatherClient],
    output: JobOutput,
    page: Column | None = None,
) -> DataFrame:
    """Fetch the catalog for each call's ``station_type``, then save and parse the responses.

    ``calls`` must also have ``catalog_response_id`` and ``run_id`` columns. Pass ``page`` if the
    service paginates large catalogs.
    """
    path = catalog_path(F.col("station_type"))
    if page is not None:
        path = F.concat(path, F.lit("?page="), page)
    requests = calls.withColumn("request_path", path)
    responses = fetch(requests, client_factory, request_id="catalog_response_id")
    return parse_responses(output.table_log("catalog_responses").append(responses))


def fetch_summaries(
    stations: DataFrame,
    day: Column,
    client_factory: Callable[[], WeatherClient],
    output: JobOutput,
    run_id: int = 0,
    max_in_flight: int | None = None,
) -> DataFrame:
    """Fetch the summary for ``day`` once per catalog entry that has a station code.

    Returns the responses with their ``fields`` or failure ``reason``. They are read back from the
    output, so re-evaluating the result does not repeat the requests.
    """
    requests = stations.where(F.col("station_code").isNotNull()).select(
        "catalog_pos",
        (F.col("catalog_pos") + run_id * _IDS_PER_RUN).alias("response_id"),
        F.lit(run_id).alias("run_id"),
        "station_code",
        day.alias("request_day"),
        daily_path(day, day, F.col("station_code")).alias("request_path"),
    )
    responses = fetch(
        requests, client_factory, request_id="catalog_pos", max_in_flight=max_in_flight
    )
    response_log = output.table_log(
        "daily_responses", "catalog_pos bigint", "request_path string"
    )
    return parse_daily_responses(response_log.append(responses))


def _start_run(output: JobOutput, run_time: datetime) -> int:
    run_log = output.table_log("ingest_runs")
    run_id = run_log.last_batch_id() + 1
    run_log.append(
        output.spark.createDataFrame([(run_id, run_time)], run_log.columns).coalesce(1)
    )
    return run_id
