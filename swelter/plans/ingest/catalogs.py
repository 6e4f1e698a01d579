"""Fetch the paginated station catalogs and extract a state's stations."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swelter.functions.wire import CATALOG_FIELDS, catalog_path, json_string
from swelter.operators.responses import parse_responses
from swelter.operators.stations import DEFAULT_STATE, STATION_TYPES, in_state
from swelter.sinks.output import JobOutput, as_rejects
from swelter.sources.weather_service import RESPONSE_SCHEMA, CatalogClient, fetch_pages
from swelter.workspace import checkpoint

# Stop fetching a catalog after this many consecutive pages fail without returning a page count.
FALLBACK_PAGE_COUNT = 3

PAGES_SCHEMA = f"run_id bigint, station_type string, page_no int, request_path string, {RESPONSE_SCHEMA}"
_CATALOG_KEY = ["run_id", "station_type", "request_path"]
_PAGE_KEY = ["run_id", "station_type", "page_no"]


def fetch_catalog_pages(
    runs: DataFrame,
    client_factory: Callable[[], CatalogClient],
    output: JobOutput,
    *,
    state: str = DEFAULT_STATE,
    station_types: Sequence[str] = STATION_TYPES,
    max_in_flight: int | None = None,
) -> DataFrame:
    """Fetch each run's catalogs and return every page with its entry counts or failure ``reason``.

    Responses are appended to the ``pages`` log, and catalogs already logged are never refetched.
    The state's entries, including duplicates, are written to the ``state_entries`` table, and
    failed pages to the rejects.
    """
    page_log = output.log("pages", PAGES_SCHEMA)
    distinct_types = F.array_distinct(F.lit(list(station_types)).cast("array<string>"))
    catalogs = runs.select(
        "run_id", F.explode(distinct_types).alias("station_type")
    ).withColumn("request_path", catalog_path(F.col("station_type")))
    page_log.append(
        _fetch_all_pages(
            catalogs.join(page_log.read(), _CATALOG_KEY, "anti"),
            client_factory,
            max_in_flight,
        )
    )
    for batch_id in range(
        output.rejects.last_batch_id() + 1, page_log.last_batch_id() + 1
    ):
        output.rejects.append(
            _failed_pages_as_rejects(parse_responses(page_log.read_batch(batch_id))),
            batch_id,
        )

    pages = parse_responses(page_log.read())
    output.table("state_entries").replace(in_state(_explode_entries(pages), state))
    state_entries = F.filter(
        "elements", lambda entry: _entry_string(entry, "state") == state
    )
    return pages.select(
        *_PAGE_KEY,
        "request_path",
        "http_status",
        "body",
        "reason",
        F.coalesce(F.array_size("elements"), F.lit(0)).alias("entry_count"),
        F.coalesce(F.array_size(state_entries), F.lit(0)).alias("state_entries"),
    )


def _fetch_all_pages(
    catalogs: DataFrame,
    client_factory: Callable[[], CatalogClient],
    max_in_flight: int | None,
) -> DataFrame:
    """Probe each catalog's initial pages for its page count, then fetch the rest in parallel."""
    probe_results = []
    for page_no in range(1, FALLBACK_PAGE_COUNT + 1):
        requests = catalogs.select(*_CATALOG_KEY, F.lit(page_no).alias("page_no"))
        probe_results.append(
            checkpoint(fetch_pages(requests, client_factory, max_in_flight))
        )
        catalogs = probe_results[-1].where(F.col("page_count").isNull())
        if catalogs.isEmpty():
            break
    initial_pages = reduce(DataFrame.union, probe_results)
    remaining_pages = F.explode(F.sequence(F.col("page_no") + 1, "page_count")).alias(
        "page_no"
    )
    requests = initial_pages.where(F.col("page_no") < F.col("page_count")).select(
        *_CATALOG_KEY, remaining_pages
    )
    return initial_pages.union(fetch_pages(requests, client_factory, max_in_flight))


def _explode_entries(pages: DataFrame) -> DataFrame:
    entries = pages.select(
        *_PAGE_KEY, F.posexplode("elements").alias("entry_pos", "entry")
    )
    fields = {
        column: _entry_string(F.col("entry"), column) for column in CATALOG_FIELDS
    }
    return entries.withColumns(fields).drop("entry")


def _failed_pages_as_rejects(pages: DataFrame) -> DataFrame:
    response_json = F.to_json(
        F.struct("request_path", "page_no", "http_status", "body")
    )
    return as_rejects(pages, "catalog", "run_id", response_json)


def _entry_string(entry: Column, column: str) -> Column:
    return json_string(entry[CATALOG_FIELDS[column]])
