"""Reports on the data fetched and stored by ingest runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.dates import SERVICE_TIME_ZONE
from swelter.operators.frequent import find_hot_keys
from swelter.operators.lookup import join_lookup_table
from swelter.operators.responses import is_usable
from swelter.plans.ingest.replies import read_saved_calls
from swelter.plans.ingest.runs import previous_local_day
from swelter.sources.tables import read_table


def ingest_run_report(
    spark: SparkSession, data_dir: str, *, time_zone: str = SERVICE_TIME_ZONE
) -> DataFrame:
    """Count total, failed and wrong-day API calls for each run with saved responses."""
    runs = previous_local_day(spark, data_dir, time_zone=time_zone)
    return summarize_runs(read_saved_calls(spark, data_dir), runs)


def summarize_runs(calls: DataFrame, runs: DataFrame) -> DataFrame:
    is_daily = F.col("stage") == "daily"
    return (
        join_lookup_table(calls, runs, "run_id", spread_by="call_id")
        .groupBy("run_id", "target_day")
        .agg(
            F.count_if(~is_daily).alias("catalog_calls"),
            F.count_if(~is_daily & ~is_usable()).alias("catalog_failures"),
            F.count_if(is_daily).alias("daily_calls"),
            F.count_if(is_daily & ~is_usable()).alias("daily_failures"),
            F.count_distinct(F.when(is_usable(), F.col("station_code"))).alias(
                "stations_served"
            ),
            F.count_if(F.col("request_day") != F.col("target_day")).alias(
                "wrong_day_calls"
            ),
            F.max("fetched_at").alias("finished_at"),
        )
    )


def approx_noisy_senders(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Return exact row counts for stations with at least ``share`` of the archived observations."""
    hot_keys = find_hot_keys(
        read_table(spark, data_dir, "observations"), "station_code", share
    )
    return hot_keys.withColumnRenamed("row_count", "row_estimate")
