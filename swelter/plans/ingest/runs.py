"""Compute the target day of an ingest run."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.dates import SERVICE_TIME_ZONE, local_day, local_yesterday
from swelter.sources.tables import read_table


def previous_local_day(
    spark: SparkSession, data_dir: str, *, time_zone: str = SERVICE_TIME_ZONE
) -> DataFrame:
    """Return each run's target day: the previous day in the weather service's time zone."""
    invoked_at = F.col("invoked_at")
    return read_table(spark, data_dir, "ingest_runs").select(
        "run_id",
        local_day(invoked_at, time_zone).alias("local_day"),
        local_yesterday(invoked_at, time_zone).alias("target_day"),
    )


def target_day(run_time: datetime, time_zone: str = SERVICE_TIME_ZONE) -> Column:
    """Return the day to fetch for a run that starts at ``run_time``."""
    if run_time.tzinfo is None:
        raise ValueError(
            "run_time needs a UTC offset, or the day would depend on the machine"
        )
    return local_yesterday(F.lit(run_time), time_zone)
