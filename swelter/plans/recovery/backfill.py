"""Backfill requests for missing days."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swelter.functions.wire import daily_path
from swelter.operators.responses import is_usable
from swelter.plans.ingest.replies import daily_replies


def backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one request for each station and date range that failed or was never requested."""
    return find_uncovered_ranges(daily_replies(spark, data_dir))


def find_uncovered_ranges(responses: DataFrame) -> DataFrame:
    """Find date ranges with no usable response between each station's first and last request.

    Uses gaps-and-islands grouping: each covered day starts a group, and the days between it and the
    next covered day form a backfill range. This avoids generating rows for unrequested days.
    """
    window = Window.partitionBy("station_code").orderBy("request_day")
    day = F.col("request_day")
    is_covered = F.col("covered")
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    return (
        responses.groupBy("station_code", "request_day")
        .agg(F.bool_or(is_usable()).alias("covered"), F.count("*").alias("calls"))
        .withColumns(
            {
                "stretch": F.count_if(is_covered).over(window),
                "lasts_until": F.coalesce(F.date_sub(F.lead(day).over(window), 1), day),
            }
        )
        .groupBy("station_code", "stretch")
        .agg(
            F.min(F.date_add(day, is_covered.cast("int"))).alias("first_day"),
            F.max("lasts_until").alias("last_day"),
            F.sum(F.when(is_covered, 0).otherwise(F.col("calls"))).alias(
                "failed_calls"
            ),
        )
        .where(first_day <= last_day)
        .select(
            "station_code",
            first_day,
            last_day,
            (F.datediff(last_day, first_day) + 1).alias("missing_days"),
            "failed_calls",
            daily_path(first_day, last_day, F.col("station_code")).alias(
                "request_path"
            ),
        )
    )
