"""Replay of rejected records after repairing known producer errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.wire import MEASUREMENT_FIELDS, json_string, merge_fields
from swelter.operators.evaluation import with_columns_evaluated_once
from swelter.operators.json_text import with_parsed_json
from swelter.operators.records import (
    ENRICHED_RECORD_SCHEMA,
    decode_records,
    enrich_decoded,
    is_accepted,
    parse_envelopes,
    rejected_value,
    validate_fields,
)
from swelter.sinks.output import JobOutput, as_rejects
from swelter.sources.tables import read_table
from swelter.workspace import checkpoint


def repair_rejected_records(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Repair rejected records and return each outcome; a null ``new_reason`` means recovered.

    Recovered records are enriched and stored. The rest are written to the rejects with their
    original value.
    """
    decoded = decode_records(read_table(spark, data_dir, "stream_records"))
    rejected = decoded.where(~is_accepted()).select(
        "sequence_no", "value", F.col("reason").alias("old_reason")
    )
    replayed = checkpoint(
        enrich_decoded(decode_with_repairs(rejected)).select(
            "sequence_no",
            "old_reason",
            "reason",
            "station_code",
            "obs_date",
            "obs_day",
            "heat_index",
            "alert",
            "enriched",
            rejected_value(),
        )
    )
    job = JobOutput(spark, output, "repair_rejected_records")
    job.log("recovered_records", ENRICHED_RECORD_SCHEMA).append(
        replayed.where(is_accepted())
    )
    job.rejects.append(as_rejects(replayed, "repair", "sequence_no"))
    return replayed.withColumnRenamed("reason", "new_reason").select(
        "sequence_no", "old_reason", "new_reason", "station_code", "heat_index", "alert"
    )


def decode_with_repairs(records: DataFrame) -> DataFrame:
    """Decode records, fixing double-encoded JSON, missing measurement keys and decimal commas."""
    parsed = with_parsed_json(records, "whole", F.col("value"), "variant")
    unwrapped = with_columns_evaluated_once(
        parsed, text=F.coalesce(json_string(F.col("whole")), "value")
    )
    envelopes = parse_envelopes(unwrapped.drop("whole"), "text").drop("text")
    names = list(MEASUREMENT_FIELDS.values())
    measurements = F.map_from_arrays(
        F.lit(names), F.array(*map(_repaired_measurement, names))
    )
    repaired = envelopes.withColumn("measurements", measurements).withColumn(
        "fields", merge_fields(F.col("fields"), F.col("measurements"))
    )
    return validate_fields(repaired.drop("measurements"))


def _repaired_measurement(name: str) -> Column:
    value = F.col("fields")[name]
    normalized = F.translate(json_string(value), ",", ".").cast("variant")
    return F.coalesce(normalized, value, F.parse_json(F.lit("null")))
