"""Dashboard delivery for a stored table or a single micro-batch of records."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swelter.operators.enrich import DEPLOYED_RULES, HeatRules
from swelter.operators.lookup import broadcast_if_small
from swelter.operators.records import enrich_records, is_accepted
from swelter.operators.routing import UNKNOWN_STATION, route_records
from swelter.sinks.dashboard import DELIVERED, POST_FAILED, DashboardSink, post_requests
from swelter.sinks.output import JobOutput, as_rejects
from swelter.sinks.tables import BatchLog
from swelter.workspace import cached

# Outcome of a failed request that is not retried because its device has received a newer record.
SUPERSEDED = "superseded"

DELIVERY_LOG_SCHEMA = (
    "sequence_no bigint, arrived_at timestamp, station_code string, obs_date string, "
    "heat_index double, alert string, body string, attempts int, http_status int, "
    "answered_ns bigint, outcome string"
)
_REQUEST_COLUMNS = [
    "sequence_no",
    "arrived_at",
    "station_code",
    "obs_date",
    "heat_index",
    "alert",
    "body",
]


def deliver_records(
    records: DataFrame,
    routes: DataFrame,
    dashboard: DashboardSink,
    output: JobOutput,
    *,
    rules: HeatRules = DEPLOYED_RULES,
) -> DataFrame:
    """Enrich the records and post them to the devices in ``routes``, which must be validated first.

    Rejects and returned rows are read from the delivery log, so evaluating them never resends.
    """
    with posted(records, routes, dashboard, rules) as outcomes:
        deliveries = delivery_log(output).append(outcomes)
    output.rejects.append(
        undelivered_as_rejects(get_undelivered_records(deliveries, records))
    )
    return deliveries


@contextmanager
def posted(
    records: DataFrame,
    routes: DataFrame,
    dashboard: DashboardSink,
    rules: HeatRules,
    *,
    once: bool = False,
) -> Iterator[DataFrame]:
    """Yield a DataFrame with one delivery log row per record.

    Evaluating it sends the requests, so evaluate it exactly once. Only records routed to a device
    are shuffled, and their raw value is dropped first.
    """
    routed = route_records(enrich_records(records, rules), routes, dashboard.base_url)
    with cached(
        routed.select(*_REQUEST_COLUMNS, "reason", "url", F.lit(0).alias("attempts"))
    ) as requests:
        sent = post_requests(
            requests.where(is_accepted()).drop("reason"), dashboard, once=once
        )
        rejected = (
            requests.where(~is_accepted())
            .drop("url")
            .withColumnRenamed("reason", "outcome")
        )
        yield sent.unionByName(rejected, allowMissingColumns=True)


def delivery_log(output: JobOutput) -> BatchLog:
    return output.log("deliveries", DELIVERY_LOG_SCHEMA)


def get_undelivered_records(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """Return the undelivered log rows with their raw ``value`` and failure ``reason``."""
    failed = deliveries.where(F.col("outcome") != DELIVERED).withColumn(
        "reason", F.col("outcome")
    )
    # Semi-join first to avoid shuffling the raw values of delivered records.
    failed_keys = broadcast_if_small(failed.select("sequence_no"))
    raw_values = records.select("sequence_no", "value").join(
        failed_keys, "sequence_no", "semi"
    )
    return failed.join(raw_values, "sequence_no")


def undelivered_as_rejects(records: DataFrame) -> DataFrame:
    reason = F.col("reason")
    stage = F.when(reason.isin(POST_FAILED, SUPERSEDED), "post").when(
        reason == UNKNOWN_STATION, "route"
    )
    return as_rejects(records, stage.otherwise("decode"), "sequence_no")
