"""Restate the history to correct the two bugs in the deployed heat rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.heat import alert_label
from swelter.plans.history.station_days import (
    load_station_days,
    monthly_table,
    with_month,
)
from swelter.sinks.output import JobOutput

CHANGE_LOG_SCHEMA = (
    "station_code string, obs_day date, heat_index double, alert string, corrected_index double, "
    "corrected_alert string, cause string"
)


def restate_alerts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the history with corrected alerts, then log and return every changed alert.

    The cause is humid_term if the index itself was wrong, and band_gap if it fell between bands.
    """
    job = JobOutput(spark, output, "restate_alerts")
    restated = restate(load_station_days(spark, data_dir, names=True))
    stored = monthly_table(job, "restated_station_days").replace(with_month(restated))
    return job.log("changed_alerts", CHANGE_LOG_SCHEMA).append(changed_alerts(stored))


def restate(station_days: DataFrame) -> DataFrame:
    return station_days.withColumn(
        "corrected_alert", alert_label(F.col("corrected_index"), gapless=True)
    )


def changed_alerts(restated: DataFrame) -> DataFrame:
    index_changed = F.col("heat_index") != F.col("corrected_index")
    cause = F.when(index_changed, "humid_term").otherwise("band_gap")
    return restated.where(F.col("alert") != F.col("corrected_alert")).withColumn(
        "cause", cause
    )
