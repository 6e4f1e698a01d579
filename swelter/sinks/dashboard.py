"""Dashboard sink that posts requests from the executors, with bounded retries."""

import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swelter.functions.wire import is_success
from swelter.operators.python_tasks import ParallelMap, call_service, call_or_default
from swelter.workspace import checkpoint

# A reserved domain that never resolves, so nothing is sent until a real URL is configured.
PLACEHOLDER_DASHBOARD_URL = "https://dashboard.invalid"
# Minimum delay between attempts, even when a retry is overdue.
MIN_RETRY_DELAY = timedelta(seconds=1)

DELIVERED = "delivered"
POST_FAILED = "post_failed"
WAITING = "waiting"


class Request(NamedTuple):
    """A single delivery attempt. ``sequence_no`` stays the same across a record's retries."""

    sequence_no: int
    url: str
    body: str
    due_unix_micros: int


class DashboardClient(Protocol):
    def post(self, request: Request, timeout_seconds: float) -> int | None:
        """Send the request once it is due. Returning ``None`` or raising counts as a timeout."""

    def close(self) -> None: ...


class DryRunDashboard:
    """No-op client for dry runs that accepts every request without sending it."""

    def post(self, request: Request, timeout_seconds: float) -> int:
        return 200

    def close(self) -> None:
        pass


@dataclass(frozen=True)
class SendPolicy:
    """Retry schedule (relative to the record's arrival), timeout, concurrency and ordering.

    With ``in_station_order``, each station's requests are sent sequentially in stream order.
    A single task sends them all, so use it only when no station can have a high request volume.
    """

    attempts_after: tuple[timedelta, ...] = tuple(
        timedelta(seconds=s) for s in (0, 5, 15)
    )
    timeout_seconds: float = 10.0
    max_in_flight: int | None = None
    in_station_order: bool = False


@dataclass(frozen=True)
class DashboardSink:
    """Dashboard sink configuration. Each task calls ``connect`` once. Defaults to a dry run."""

    connect: Callable[[], DashboardClient] = DryRunDashboard
    base_url: str = PLACEHOLDER_DASHBOARD_URL
    policy: SendPolicy = SendPolicy()

    def job_name(self, name: str) -> str:
        """Return the job name, with a suffix for dry runs.

        A dry run gets its own checkpoint and log, so that a real run still posts every record.
        """
        return f"{name}.dry-run" if self.connect is DryRunDashboard else name


def post_requests(
    requests: DataFrame, dashboard: DashboardSink, *, once: bool = False
) -> DataFrame:
    """Post each row's ``body`` to its ``url``, retrying until it succeeds or exhausts its attempts.

    Increments ``attempts`` and adds ``outcome``, the last ``http_status`` and its Unix timestamp,
    ``answered_ns``. Drops ``url``, which contains the device token. With ``once``, each row gets a
    single attempt and is marked as waiting if it can still be retried. ``requests`` is read several
    times, so callers should cache it.

    Payloads have no timestamp, so a device shows the last one it received. Each device's latest
    record is therefore posted in a second pass, which lets older records be spread over all tasks.
    Rows are range-partitioned by device, and a high-volume device spans many tasks. With ``once``,
    rows are hash-partitioned instead, so that a slow device doesn't create a straggler task that
    delays the micro-batch.
    """
    device_stats = requests.groupBy("url").agg(
        F.max("sequence_no").alias("newest"), F.count("*").alias("n")
    )
    latest_count, total_count = device_stats.agg(
        F.count("*"), F.coalesce(F.sum("n"), F.lit(0))
    ).first()
    preserve_order = dashboard.policy.in_station_order

    def post_rows(df: DataFrame, row_count: int) -> DataFrame:
        return call_service(
            df,
            dashboard.connect,
            partial(_post_batch, dashboard.policy, once),
            "attempts int, http_status int, answered_ns bigint",
            spread_by="station_code" if preserve_order else "sequence_no",
            order_by=["station_code" if preserve_order else "url", "sequence_no"],
            in_ranges=not (preserve_order or once),
            consumed=["url", "attempts"],
            max_in_flight=dashboard.policy.max_in_flight,
            count=row_count,
        )

    if preserve_order or total_count == latest_count:
        results = post_rows(requests, total_count)
    else:
        latest_keys = checkpoint(
            device_stats.select(F.col("newest").alias("sequence_no"))
        )
        older, latest = (
            requests.join(latest_keys, "sequence_no", how) for how in ("anti", "semi")
        )
        results = checkpoint(post_rows(older, total_count - latest_count)).union(
            post_rows(latest, latest_count)
        )
    outcome = (
        F.when(is_success(F.col("http_status")), DELIVERED)
        .when(F.col("attempts") < len(dashboard.policy.attempts_after), WAITING)
        .otherwise(POST_FAILED)
    )
    return results.withColumn("outcome", outcome)


def _post_batch(
    policy: SendPolicy,
    once: bool,
    client: DashboardClient,
    each: ParallelMap,
    batch: pa.RecordBatch,
) -> dict[str, pa.Array]:
    sequence_nos, urls, bodies = (
        batch[name].to_pylist() for name in ("sequence_no", "url", "body")
    )
    arrival_times = batch["arrived_at"].cast(pa.int64()).to_pylist()
    attempts = batch["attempts"].to_pylist()
    statuses = [None] * len(batch)
    delays = [delay // timedelta(microseconds=1) for delay in policy.attempts_after]
    # Rows within a queue are sent sequentially; different queues are sent concurrently.
    queue_keys = (
        batch["station_code"].to_pylist() if policy.in_station_order else sequence_nos
    )
    response_timestamps = [None] * len(batch)

    def post_row(idx: int) -> tuple[int | None, int]:
        due_micros = arrival_times[idx] + delays[attempts[idx]]
        request = Request(sequence_nos[idx], urls[idx], bodies[idx], due_micros)
        return (
            call_or_default(None, client.post, request, policy.timeout_seconds),
            time.time_ns(),
        )

    def is_pending(idx: int) -> bool:
        return attempts[idx] < len(delays) and not 200 <= (statuses[idx] or 0) <= 299

    # Send all first attempts before any retry, so that a failing device doesn't block the others.
    for _ in range(1 if once else len(delays)):
        pending = list(filter(is_pending, range(len(batch))))
        queues = [
            list(indices)
            for _, indices in groupby(pending, key=lambda idx: queue_keys[idx])
        ]
        responses = chain.from_iterable(
            each(lambda queue: list(map(post_row, queue)), queues)
        )
        for idx, response in zip(pending, responses):
            attempts[idx] += 1
            statuses[idx], response_timestamps[idx] = response
    return {
        "attempts": pa.array(attempts, pa.int32()),
        "http_status": pa.array(statuses, pa.int32()),
        "answered_ns": pa.array(response_timestamps, pa.int64()),
    }
