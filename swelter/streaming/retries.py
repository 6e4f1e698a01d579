"""Retry a stream's failed requests outside its micro-batches.

Each batch makes one attempt and writes retryable failures to the ``waiting`` log. A retry round
consumes those rows plus any still pending from the previous round, posts the ones that are due, and
writes all of them as one batch of the ``retries`` log. Earlier rounds are therefore not needed to
determine which requests are pending.
"""

import threading
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swelter.functions.wire import telemetry_url
from swelter.operators.routing import UNKNOWN_STATION
from swelter.plans.enrichment.delivery import (
    DELIVERY_LOG_SCHEMA,
    SUPERSEDED,
    delivery_log,
    undelivered_as_rejects,
)
from swelter.sinks.dashboard import (
    DELIVERED,
    MIN_RETRY_DELAY,
    WAITING,
    DashboardSink,
    post_requests,
)
from swelter.sinks.output import JobOutput
from swelter.sinks.tables import BatchLog
from swelter.workspace import cached, checkpoint

_PENDING_SCHEMA = f"{DELIVERY_LOG_SCHEMA}, value string, first_batch bigint"


def read_deliveries(output: JobOutput) -> DataFrame:
    """Return one row for each record with a final delivery outcome."""
    log = delivery_log(output)
    retry_log = _rounds(output)
    deliveries = (
        log.read().select(*log.columns).union(retry_log.read().select(*log.columns))
    )
    return deliveries.where(F.col("outcome") != WAITING)


class RetryQueue:
    def __init__(self, routes: DataFrame, dashboard: DashboardSink, output: JobOutput):
        self._routes, self._dashboard = routes, dashboard
        self._deliveries = delivery_log(output)
        self._rounds = _rounds(output)
        self._waiting = output.log("waiting", _PENDING_SCHEMA)
        self._rejects = JobOutput(
            output.spark, output.root, f"{output.job}.retries"
        ).rejects
        self._has_work = threading.Event()
        self._last_round = self._rounds.last_batch_id()
        if self._waiting.last_batch_id() >= 0:
            self._has_work.set()
        if self._last_round >= 0:
            self._reject_ended(self._last_round)

    def add(self, failed: DataFrame, batch_id: int) -> None:
        if self._waiting.append_if_any(
            failed.withColumn("first_batch", F.lit(batch_id)), batch_id
        ):
            self._has_work.set()

    def run_round(self) -> bool:
        """Retry due requests after a short delay. Return whether more may be pending."""
        if self._has_work.is_set():
            self._has_work.clear()
            pending = checkpoint(self._open_rows())
            if not pending.isEmpty():
                time.sleep(MIN_RETRY_DELAY.total_seconds())
                self._post_due(pending)
                self._has_work.set()
        return self._has_work.is_set()

    def _open_rows(self) -> DataFrame:
        last_batch_id = self._waiting.last_batch_id()
        pending = self._waiting.read().where(F.col("batch_id") <= last_batch_id)
        if self._last_round >= 0:
            last_round = self._rounds.read_batch(self._last_round)
            pending = pending.where(
                F.col("batch_id") > last_round.first()["taken_through"]
            ).unionByName(
                last_round.where(F.col("outcome") == WAITING), allowMissingColumns=True
            )
        return pending.withColumn("taken_through", F.lit(last_batch_id)).select(
            *self._rounds.columns
        )

    def _post_due(self, pending: DataFrame) -> None:
        delays = F.array(*map(F.lit, self._dashboard.policy.attempts_after))
        is_early = (
            F.col("arrived_at") + F.get(delays, "attempts") > F.current_timestamp()
        )
        classified = self._end_pointless(pending)
        classified = checkpoint(
            classified.withColumn("is_early", is_early.eqNullSafe(True))
        )
        is_waiting = F.col("outcome") == WAITING
        if classified.where(~(is_waiting & F.col("is_early"))).isEmpty():
            return
        is_due = is_waiting & ~F.col("is_early")
        url = telemetry_url(self._dashboard.base_url, F.col("device_token"))
        due = (
            classified.where(is_due)
            .join(self._routes, "station_code")
            .withColumn("url", url)
        )
        with cached(due.drop("device_token", "http_status", "answered_ns")) as requests:
            sent = post_requests(requests, self._dashboard, once=True)
            self._rounds.append(
                sent.unionByName(classified.where(~is_due)), self._last_round + 1
            )
        self._last_round += 1
        self._reject_ended(self._last_round)

    def _end_pointless(self, pending: DataFrame) -> DataFrame:
        """Set a final outcome on requests with no route or with a newer delivery to their device."""
        min_batch_id = pending.agg(F.min("first_batch")).first()[0]
        columns = ["station_code", "sequence_no", "outcome"]
        latest_delivered = (
            self._deliveries.read(after=min_batch_id - 1)
            .select(*columns)
            .union(
                self._rounds.read()
                .where(F.col("first_batch") >= min_batch_id)
                .select(*columns)
            )
            .where(F.col("outcome") == DELIVERED)
            .join(self._routes, "station_code")
            .groupBy("device_token")
            .agg(F.max("sequence_no").alias("newest"))
        )
        outcome = (
            F.when(F.col("device_token").isNull(), UNKNOWN_STATION)
            .when(F.col("newest") > F.col("sequence_no"), SUPERSEDED)
            .otherwise(WAITING)
        )
        routed = pending.join(self._routes, "station_code", "left")
        routed = routed.join(latest_delivered, "device_token", "left")
        return routed.withColumn("outcome", outcome).select(*pending.columns)

    def _reject_ended(self, round_no: int) -> None:
        failed = self._rounds.read_batch(round_no).where(
            ~F.col("outcome").isin(DELIVERED, WAITING)
        )
        rejects = undelivered_as_rejects(failed.withColumnRenamed("outcome", "reason"))
        self._rejects.append_if_any(rejects, round_no)


def _rounds(output: JobOutput) -> BatchLog:
    """Return the retry log. ``taken_through`` is the last ``waiting`` batch a round consumed."""
    return output.log("retries", f"{_PENDING_SCHEMA}, taken_through bigint")
