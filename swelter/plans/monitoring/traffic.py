"""Reports on the throughput and schema of the record stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.dates import hour_start, utc_day
from swelter.functions.wire import json_kind
from swelter.operators.evaluation import with_columns_evaluated_once
from swelter.operators.records import parse_envelopes
from swelter.sources.tables import read_table


def wire_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types received each day to detect producer schema drift."""
    return profile_fields(read_table(spark, data_dir, "stream_records"))


def profile_fields(records: DataFrame) -> DataFrame:
    fields = (
        parse_envelopes(records)
        .withColumn("arrival_day", utc_day(F.col("arrived_at")))
        .select(
            "arrival_day",
            "sequence_no",
            "station_code",
            F.explode("fields").alias("field_name", "content"),
        )
    )
    typed_fields = with_columns_evaluated_once(
        fields, type_name=F.schema_of_variant("content")
    )
    json_type = json_kind(F.col("type_name"), F.col("content"))
    return typed_fields.groupBy(
        "arrival_day", "field_name", json_type.alias("value_kind")
    ).agg(
        F.count("*").alias("record_count"),
        F.count_distinct("station_code").alias("station_count"),
        F.min("sequence_no").alias("first_sequence_no"),
    )


def shard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shard's hourly records, bytes, peak records per second and top partition key."""
    return compute_hourly_load(read_table(spark, data_dir, "stream_records"))


def compute_hourly_load(records: DataFrame) -> DataFrame:
    """Compute hourly load metrics per shard.

    Grouping sets pre-aggregate by second and by partition key in one pass, so no single task has
    to process all of a shard's records for an hour.
    """
    group_keys = ["shard_id", "hour_start"]
    counts = (
        records.select(
            "shard_id",
            hour_start(F.col("arrived_at")).alias("hour_start"),
            F.unix_seconds("arrived_at").alias("second"),
            "partition_key",
            F.octet_length("value").alias("bytes"),
        )
        .groupingSets(
            [[*group_keys, "second"], [*group_keys, "partition_key"]],
            *group_keys,
            "second",
            "partition_key",
        )
        .agg(F.count("*").alias("records"), F.sum("bytes").alias("bytes"))
    )
    is_per_second = F.col("second").isNotNull()
    records = F.col("records")
    top_key = F.min(
        F.when(~is_per_second, F.struct((-records).alias("negated"), "partition_key"))
    )
    return counts.groupBy(*group_keys).agg(
        F.sum(F.when(is_per_second, records)).alias("record_count"),
        F.sum(F.when(is_per_second, F.col("bytes"))).alias("payload_bytes"),
        F.max(F.when(is_per_second, records)).alias("peak_per_second"),
        top_key["partition_key"].alias("top_key"),
        (-top_key["negated"]).alias("top_key_records"),
    )
