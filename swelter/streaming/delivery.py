"""The main streaming job: enrich each record and post it to its station's dashboard device."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.operators.enrich import DEPLOYED_RULES, HeatRules
from swelter.operators.routing import validate_routes
from swelter.plans.enrichment.delivery import (
    delivery_log,
    posted,
    get_undelivered_records,
    undelivered_as_rejects,
)
from swelter.sinks.console import preview
from swelter.sinks.dashboard import DELIVERED, WAITING, DashboardSink
from swelter.sinks.output import JobOutput
from swelter.sources.tables import read_table, stream_stored_records
from swelter.streaming.queries import start_ordered_query
from swelter.streaming.retries import RetryQueue, read_deliveries

DEFAULT_TRIGGER_INTERVAL = "1 second"


def stream_enrich_and_deliver(
    spark: SparkSession,
    data_dir: str,
    *,
    application: str = "stream_enrich_and_deliver",
    dashboard: DashboardSink = DashboardSink(),
    corrected_formula: bool = False,
    gapless_bands: bool = False,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deliver the stored record stream and return each record's outcome and delivered payload."""
    job_output = JobOutput(spark, output, dashboard.job_name(application))
    records = stream_stored_records(spark, data_dir, whole_backlog=True)
    rules = HeatRules(corrected_formula, gapless_bands)
    deliver_stream(
        records,
        read_table(spark, data_dir, "routes"),
        dashboard,
        job_output,
        interval,
        rules,
    )
    delivered_body = F.when(F.col("outcome") == DELIVERED, F.col("body")).alias("body")
    return read_deliveries(job_output).select(
        "sequence_no", "station_code", "outcome", "heat_index", "alert", delivered_body
    )


def deliver_stream(
    records: DataFrame,
    routes: DataFrame,
    dashboard: DashboardSink,
    output: JobOutput,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
    rules: HeatRules = DEPLOYED_RULES,
) -> None:
    """Post each micro-batch from the executors and preview its raw and enriched records.

    Each batch attempts a record once; retries run concurrently and never block the stream.
    Returns once the stream has stopped and no requests are pending.

    Every record appears in :func:`read_deliveries` exactly once. Requests are sent at least once:
    if a batch fails before its log is written, its requests are resent.
    """
    routes, log = validate_routes(routes), delivery_log(output)
    retry_queue = RetryQueue(routes, dashboard, output)
    is_waiting = F.col("outcome") == WAITING

    def deliver_batch(batch: DataFrame, batch_id: int) -> None:
        preview(batch.select("sequence_no", "value"), f"Batch {batch_id}, raw")
        if not log.has_batch(batch_id):
            with posted(batch, routes, dashboard, rules, once=True) as outcomes:
                log.append(outcomes, batch_id)
        deliveries = log.read_batch(batch_id)
        outcomes = set(deliveries.agg(F.collect_set("outcome")).first()[0])
        if outcomes - {DELIVERED, WAITING}:
            permanent_failures = get_undelivered_records(
                deliveries.where(~is_waiting), batch
            )
            output.rejects.append(undelivered_as_rejects(permanent_failures), batch_id)
        if WAITING in outcomes:
            retry_queue.add(
                get_undelivered_records(deliveries.where(is_waiting), batch), batch_id
            )
        enriched = deliveries.select("sequence_no", "station_code", "body").dropna(
            subset="body"
        )
        preview(enriched, f"Batch {batch_id}, enriched")

    query = start_ordered_query(records, deliver_batch, output, interval)
    try:
        while not query.awaitTermination(timeout=1):
            retry_queue.run_round()
    finally:
        query.stop()
    while retry_queue.run_round():
        pass
