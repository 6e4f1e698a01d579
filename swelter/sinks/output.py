"""Output folder layout and the rejects table shared by all jobs.

::

    <root>/<job>/<table>         the job's tables and logs
    <root>/<job>/checkpoint      a streaming job's offsets and state
    <root>/rejects/job=<job>     the job's rejected rows, one batch per run or micro-batch
"""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.sinks.tables import BatchLog, DeltaTable, VersionedTable
from swelter.sources.tables import SCHEMAS
from swelter.storage import Storage
from swelter.workspace import new_folder_path

# ``source_id`` is the row's ID in its source table, and ``value`` is its raw content.
REJECTS_SCHEMA = (
    "stage string, reason string, source_id bigint, station_code string, value string"
)


class JobOutput:
    """A job's output tables and logs. ``root`` defaults to a new folder in the shared workspace."""

    def __init__(self, spark: SparkSession, root: str | None, job: str):
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", job) or job == "rejects":
            raise ValueError(f"{job!r} cannot name a job's folder")
        self.spark = spark
        self.root = (root or new_folder_path(spark, "output")).rstrip("/")
        self.job = job

    def path(self, name: str) -> str:
        return f"{self.root}/{self.job}/{name}"

    def table(self, name: str, **table_options) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), **table_options)

    def delta_table(self, name: str, schema: str, **table_options) -> DeltaTable:
        return DeltaTable(self.spark, self.path(name), schema, **table_options)

    def log(self, name: str, schema: str) -> BatchLog:
        return BatchLog(self.spark, self.path(name), schema)

    def table_log(self, name: str, *extra_columns: str) -> BatchLog:
        """Return a log with an input table's name and schema, for downstream jobs to read."""
        return self.log(f"{name}.parquet", ", ".join([SCHEMAS[name], *extra_columns]))

    @property
    def rejects(self) -> BatchLog:
        return BatchLog(
            self.spark, f"{self.root}/rejects/job={self.job}", REJECTS_SCHEMA
        )


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Read the rejected rows of all jobs under ``root``, with their ``job`` and ``batch_id``."""
    folders = Storage(spark).names(f"{root.rstrip('/')}/rejects/job=*") or ["job=none"]
    job_outputs = [
        JobOutput(spark, root, folder.removeprefix("job=")) for folder in folders
    ]
    rejects = [
        output.rejects.read().withColumn("job", F.lit(output.job))
        for output in job_outputs
    ]
    return reduce(DataFrame.union, rejects)


def as_rejects(
    df: DataFrame,
    stage: Column | str,
    source_id_col: str,
    value: Column | str = "value",
) -> DataFrame:
    """Return the rows with a non-null ``reason``, projected to the rejects schema."""
    station_code = (
        F.col("station_code") if "station_code" in df.columns else F.lit(None)
    )
    return df.where(F.col("reason").isNotNull()).select(
        F.lit(stage).alias("stage"),
        "reason",
        F.col(source_id_col).alias("source_id"),
        station_code.cast("string").alias("station_code"),
        (F.col(value) if isinstance(value, str) else value).alias("value"),
    )


def whole_rows_as_rejects(
    df: DataFrame, stage: str, reason: str, source_id_col: str
) -> DataFrame:
    """Convert all the given rows of a typed table to rejects, storing each row as JSON."""
    row_json = F.to_json(
        F.struct(*df.columns), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
    return as_rejects(
        df.withColumn("reason", F.lit(reason)), stage, source_id_col, row_json
    )
