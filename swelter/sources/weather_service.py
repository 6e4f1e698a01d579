"""Call the weather service from the executors."""

import time
from collections.abc import Callable
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swelter.operators.python_tasks import ParallelMap, call_service, call_or_default

RESPONSE_SCHEMA = "http_status int, body string, fetched_at timestamp"
_PAGE_REQUEST_COLUMNS = ("run_id", "request_path", "page_no")


class WeatherClient(Protocol):
    def get(self, path: str) -> tuple[int | None, str | None]:
        """Return the HTTP status and body. A None status or an exception means no response."""

    def close(self) -> None: ...


class Page(NamedTuple):
    """One page of a catalog. ``page_count`` is None if the response doesn't include it."""

    http_status: int | None = None
    body: str | None = None
    page_count: int | None = None


class CatalogClient(Protocol):
    def get_page(self, run_id: int, path: str, page_no: int) -> Page:
        """Fetch a page, numbered from 1. A None status or an exception means no response."""

    def close(self) -> None: ...


def fetch(
    requests: DataFrame,
    connect: Callable[[], WeatherClient],
    *,
    request_id: str,
    max_in_flight: int | None = None,
) -> DataFrame:
    """Fetch each row's ``request_path``, adding ``http_status``, ``body`` and ``fetched_at``.

    Every request yields a row, even if others fail. Each task fetches one range of paths.
    """
    return call_service(
        requests,
        connect,
        _fetch_batch,
        RESPONSE_SCHEMA,
        spread_by=request_id,
        order_by=["request_path"],
        in_ranges=True,
        max_in_flight=max_in_flight,
    )


def fetch_pages(
    requests: DataFrame,
    connect: Callable[[], CatalogClient],
    max_in_flight: int | None = None,
) -> DataFrame:
    """Like :func:`fetch`, for rows with a ``run_id`` and a ``page_no``; adds ``page_count``."""
    return call_service(
        requests.withColumn("request_id", F.xxhash64(*_PAGE_REQUEST_COLUMNS)),
        connect,
        _fetch_page_batch,
        f"{RESPONSE_SCHEMA}, page_count int",
        spread_by="request_id",
        order_by=_PAGE_REQUEST_COLUMNS,
        in_ranges=True,
        consumed=["request_id"],
        max_in_flight=max_in_flight,
    )


def _fetch_batch(
    client: WeatherClient, each: ParallelMap, batch: pa.RecordBatch
) -> dict[str, pa.Array]:
    def fetch_path(path: str) -> tuple:
        return *call_or_default((None, None), client.get, path), time.time_ns() // 1000

    return _response_columns(list(each(fetch_path, batch["request_path"].to_pylist())))


def _fetch_page_batch(
    client: CatalogClient, each: ParallelMap, batch: pa.RecordBatch
) -> dict[str, pa.Array]:
    def fetch_page(request: tuple) -> tuple[Page, int]:
        return (
            call_or_default(Page(), client.get_page, *request),
            time.time_ns() // 1000,
        )

    pages = list(
        each(
            fetch_page,
            zip(*(batch[name].to_pylist() for name in _PAGE_REQUEST_COLUMNS)),
        )
    )
    columns = _response_columns(
        [(page.http_status, page.body, ts) for page, ts in pages]
    )
    return columns | {
        "page_count": pa.array([page.page_count for page, _ in pages], pa.int32())
    }


def _response_columns(responses: list[tuple]) -> dict[str, pa.Array]:
    return {
        "http_status": pa.array([status for status, _, _ in responses], pa.int32()),
        "body": pa.array([body for _, body, _ in responses], pa.string()),
        "fetched_at": pa.array(
            [ts for _, _, ts in responses], pa.timestamp("us", "UTC")
        ),
    }
