"""Station state and name history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swelter.operators.responses import explode_catalog_entries
from swelter.operators.selection import first_per_key
from swelter.plans.ingest.replies import read_catalog_responses
from swelter.sinks.output import JobOutput
from swelter.sources.tables import read_table

TRACKED_COLUMNS = ["state", "station_name"]


def catalog_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write every version of each station's state and name with its validity interval."""
    entries = explode_catalog_entries(read_catalog_responses(spark, data_dir))
    versions = station_versions(entries, read_table(spark, data_dir, "ingest_runs"))
    return (
        JobOutput(spark, output, "catalog_history")
        .table("station_versions")
        .replace(versions)
    )


def station_versions(entries: DataFrame, runs: DataFrame) -> DataFrame:
    """Build SCD2 versions from per-run snapshots. A station missing from a run stays unchanged.

    Entries are first deduplicated by station and run, so the run count bounds each window's size.
    """
    snapshots = first_per_key(
        entries.where(F.col("station_code").isNotNull()),
        ["station_code", "run_id"],
        ["catalog_response_id", "entry_pos"],
    ).join(runs, "run_id")
    run_window = Window.partitionBy("station_code").orderBy("invoked_at", "run_id")
    version_window = Window.partitionBy("station_code").orderBy("version_no")
    attributes = F.struct(*TRACKED_COLUMNS)
    return (
        snapshots.withColumn(
            "changed", ~attributes.eqNullSafe(F.lag(attributes).over(run_window))
        )
        .withColumn("version_no", F.count_if("changed").over(run_window).cast("int"))
        .groupBy("station_code", "version_no", *TRACKED_COLUMNS)
        .agg(F.min("invoked_at").alias("valid_from"), F.count("*").alias("runs_seen"))
        .withColumn("valid_to", F.lead("valid_from").over(version_window))
        .select(
            "station_code",
            "version_no",
            *TRACKED_COLUMNS,
            "valid_from",
            "valid_to",
            "runs_seen"
        )
    )
