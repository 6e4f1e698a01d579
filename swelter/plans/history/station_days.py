"""The validated history that reports and models read: one enriched row per station and day."""

import logging
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.dates import month_start, parse_day
from swelter.functions.wire import READINGS
from swelter.operators.enrich import clean_readings, enrich, measured_mean
from swelter.operators.selection import first_per_key
from swelter.operators.stations import filter_valid_dates
from swelter.sinks.output import JobOutput, whole_rows_as_rejects
from swelter.sinks.tables import VersionedTable
from swelter.sources.tables import read_table, table_path
from swelter.storage import Storage

JOB_NAME = "station_day_table"
STATION_DAY_KEY = ["station_code", "obs_day"]


def station_day_table(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the history partitioned by month. Observations without a valid date are rejected.

    If ``output`` is the data directory, all reports read this table instead of the raw archive
    until the archive changes.
    """
    # Fingerprint before reading, so a file that arrives mid-job marks the table as stale.
    fingerprint = _archive_fingerprint(spark, data_dir)
    observations = read_table(spark, data_dir, "observations")
    job = JobOutput(spark, output, JOB_NAME)
    job.rejects.append(undated_as_rejects(observations))
    station_days = with_month(build_station_days(observations))
    return (
        _history_table(job).replace(station_days, source=fingerprint).drop("obs_month")
    )


def read_station_days(
    spark: SparkSession, output: str, first_day: date, last_day: date
) -> DataFrame:
    """Read an inclusive date range from the stored history, pruning other month partitions."""
    return (
        _history_table(JobOutput(spark, output, JOB_NAME))
        .read()
        .where(F.col("obs_month").between(first_day.replace(day=1), last_day))
        .where(F.col("obs_day").between(first_day, last_day))
        .drop("obs_month")
    )


def load_station_days(
    spark: SparkSession, data_dir: str, *, names: bool = False
) -> DataFrame:
    """Read the history stored in ``data_dir`` if it is up to date, else build it from the archive.

    Station names are the only free-text payload, so they are dropped unless ``names`` is set.
    """
    excluded_columns = [] if names else ["station_name"]
    table = _history_table(JobOutput(spark, data_dir, JOB_NAME))
    if table.exists():
        if _archive_fingerprint(spark, data_dir) in (None, table.source()):
            return table.read().drop("obs_month", *excluded_columns)
        logging.getLogger(__name__).warning(
            "%s is outdated; reading the archive", table.path
        )
    return build_station_days(
        read_table(spark, data_dir, "observations").drop(*excluded_columns)
    )


def build_station_days(observations: DataFrame) -> DataFrame:
    """Keep each station-day's first summary, null out its invalid readings and enrich it."""
    value_columns = [
        name for name in ("station_name", *READINGS) if name in observations.columns
    ]
    versions = filter_valid_dates(observations).select(
        *STATION_DAY_KEY, "response_pos", *value_columns
    )
    station_days = enrich(
        clean_readings(first_per_key(versions, STATION_DAY_KEY, ["response_pos"]))
    )
    return station_days.select(
        *STATION_DAY_KEY,
        *value_columns,
        "imputed",
        "heat_index",
        "alert",
        "corrected_index"
    )


def undated_as_rejects(observations: DataFrame) -> DataFrame:
    invalid = observations.where(parse_day(F.col("obs_date")).isNull())
    return whole_rows_as_rejects(invalid, "history", "bad_date", "response_pos")


def select_heat_index_days(station_days: DataFrame) -> DataFrame:
    """Select station, day and ``corrected_index`` for rows with a non-null index."""
    return station_days.where(F.col("corrected_index").isNotNull()).select(
        *STATION_DAY_KEY, "corrected_index"
    )


def select_measured_days(station_days: DataFrame) -> DataFrame:
    """Select station, day and ``temp_mean`` for rows whose mean was measured, not imputed."""
    return station_days.where(measured_mean().isNotNull()).select(
        *STATION_DAY_KEY, "temp_mean"
    )


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("obs_month", month_start("obs_day"))


def monthly_table(output: JobOutput, name: str) -> VersionedTable:
    """Return a table partitioned by month and sorted by day, so date range scans can skip data."""
    return output.table(name, partition_by="obs_month", sort_by=["obs_day"])


def _archive_fingerprint(spark: SparkSession, data_dir: str) -> str | None:
    """Hash the archive's file list, size and modification time; None if there is no archive."""
    storage = Storage(spark)
    path = table_path(data_dir, "observations")
    if not storage.exists(path):
        return None
    files = sorted(read_table(spark, data_dir, "observations").inputFiles())
    return sha256(
        repr((files, storage.size(path), storage.modified_at(path))).encode()
    ).hexdigest()


def _history_table(output: JobOutput) -> VersionedTable:
    return monthly_table(output, "station_days")
