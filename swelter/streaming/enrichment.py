"""Streaming enrichment of raw records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from swelter.operators.enrich import DEPLOYED_RULES, HeatRules
from swelter.operators.records import (
    ENRICHED_RECORD_SCHEMA,
    enrich_records,
    is_accepted,
    rejected_value,
)
from swelter.sinks.output import JobOutput, as_rejects
from swelter.sinks.tables import BatchLog
from swelter.sources.tables import stream_stored_records
from swelter.streaming.queries import start_query, await_queries
from swelter.workspace import cached


def stream_enrich_records(
    spark: SparkSession,
    data_dir: str,
    *,
    application: str = "stream_enrich_records",
    corrected_formula: bool = False,
    gapless_bands: bool = False,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Add the heat index and alert to each record's JSON. Invalid records go to the rejects log."""
    job_output = JobOutput(spark, output, application)
    rules = HeatRules(corrected_formula, gapless_bands)
    await_queries(
        start_enrichment(
            stream_stored_records(spark, data_dir), job_output, interval, rules
        )
    )
    return enriched_log(job_output).read().drop("batch_id")


def start_enrichment(
    records: DataFrame,
    output: JobOutput,
    interval: str | None = None,
    rules: HeatRules = DEPLOYED_RULES,
) -> StreamingQuery:
    """Write each record exactly once, to either the enriched log or the rejects log."""
    log = enriched_log(output)
    enriched = enrich_records(records, rules).select(
        *log.columns, "reason", rejected_value()
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            log.append(batch.where(is_accepted()), batch_id)
            output.rejects.append_if_any(
                as_rejects(batch, "decode", "sequence_no"), batch_id
            )

    return start_query(enriched, write_batch, output, interval)


def enriched_log(output: JobOutput) -> BatchLog:
    return output.log("enriched_records", ENRICHED_RECORD_SCHEMA)
