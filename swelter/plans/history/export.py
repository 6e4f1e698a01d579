"""CSV export of the history, for tools that can't read Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.heat import NOT_AVAILABLE
from swelter.functions.numbers import format_hundredths
from swelter.functions.wire import READINGS
from swelter.plans.history.station_days import load_station_days
from swelter.sinks.output import JobOutput
from swelter.sinks.tables import repartition_for_write
from swelter.storage import Storage, new_staging_path

NUMBER_COLUMNS = (*READINGS, "heat_index")
COLUMNS = ("station_code", "obs_date", "station_name", *NUMBER_COLUMNS, "alert")

# Standard CSV with doubled quotes. Spark's defaults would trim names and escape with backslashes.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_dashboard_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the history as CSV with N/A for missing values, and return the rows as read back.

    Each export is written to a new numbered directory, partitioned by month.
    """
    job = JobOutput(spark, output, "export_dashboard_history")
    last_export = Storage(spark).last_name(job.path("export-*")) or "export-0"
    export_dir = job.path(f"export-{int(last_export.removeprefix('export-')) + 1:06d}")
    write_export(load_station_days(spark, data_dir, names=True), export_dir)
    return read_export(spark, export_dir)


def write_export(station_days: DataFrame, export_dir: str) -> None:
    formatted = (
        station_days.withColumn("obs_date", F.col("obs_day").cast("string"))
        .withColumns({name: format_hundredths(F.col(name)) for name in NUMBER_COLUMNS})
        .select(*COLUMNS, F.substring("obs_date", 1, 7).alias("month"))
        .fillna(NOT_AVAILABLE)
    )
    writer = repartition_for_write(formatted, "month").write.partitionBy("month")
    staging_path = new_staging_path(export_dir)
    writer.csv(staging_path, quoteAll=True, **CSV_OPTIONS)
    Storage(station_days.sparkSession).publish(staging_path, export_dir)


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    schema = ", ".join(f"{name} string" for name in COLUMNS)
    df = spark.read.csv(export_dir, schema=schema, multiLine=True, **CSV_OPTIONS)
    # The files contain no nulls, so any value Spark reads as null is an empty string.
    return df.select(*COLUMNS).fillna("")
