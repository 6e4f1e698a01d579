"""SparkSession configuration for the command-line interface."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Allow duplicate JSON keys and keep the last value, as most JSON parsers do.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "swelter", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. Master, memory and ``spark.checkpoint.dir`` come from the cluster."""
    spark_conf = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=spark_conf).getOrCreate()
