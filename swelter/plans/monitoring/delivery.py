"""Reports on record delivery from the stream to the dashboard."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swelter.functions.dates import seconds_between, utc_day
from swelter.functions.quantiles import approx_percentiles
from swelter.functions.wire import is_success
from swelter.operators.records import decode_records, is_accepted
from swelter.operators.stations import DEFAULT_STATE
from swelter.sources.tables import read_table


def route_coverage(
    spark: SparkSession, data_dir: str, *, state: str = DEFAULT_STATE
) -> DataFrame:
    """Check routes against the catalog and stream for missing or idle devices and shared tokens."""
    return reconcile_routes(
        read_table(spark, data_dir, "routes"),
        read_table(spark, data_dir, "stations"),
        decode_records(read_table(spark, data_dir, "stream_records")),
        state,
    )


def reconcile_routes(
    routes: DataFrame, stations: DataFrame, decoded: DataFrame, state: str
) -> DataFrame:
    """Summarize each station's route, catalog entry and traffic, using a union instead of joins."""
    catalogued = stations.select(
        "station_code", F.col("state").eqNullSafe(state).alias("in_state")
    )
    routed = routes.select("station_code", F.lit(False).alias("owns_token"))
    token_ownership = (
        routes.groupBy("device_token")
        .agg(
            F.min("station_code").alias("station_code"),
            (F.count("*") == 1).alias("owns_token"),
        )
        .drop("device_token")
    )
    combined = decoded.where(is_accepted()).select("station_code", "arrived_at")
    for df in (catalogued, routed, token_ownership):
        combined = combined.unionByName(df, allowMissingColumns=True)
    return (
        combined.where(F.col("station_code").isNotNull())
        .groupBy("station_code")
        .agg(
            (F.count("in_state") > 0).alias("in_catalog"),
            (F.count_if("in_state") > 0).alias("in_state"),
            (F.count("owns_token") > 0).alias("has_route"),
            F.bool_or("owns_token").eqNullSafe(False).alias("token_shared"),
            F.count("arrived_at").alias("record_count"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )


def delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily gateway successes, timeouts, HTTP errors, duplicate deliveries and latency."""
    return compute_daily_health(read_table(spark, data_dir, "telemetry_posts"))


def compute_daily_health(posts: DataFrame) -> DataFrame:
    """Aggregate posts into daily delivery metrics.

    Every successful post after a record's first is a duplicate delivery. Counting these only
    requires the day of the first success, which avoids sorting each record's posts.
    """
    succeeded = is_success(F.col("http_status"))
    latency = F.when(succeeded, F.col("latency_ms"))
    daily_record_stats = (
        posts.distinct()
        .groupBy("sequence_no", utc_day(F.col("posted_at")).alias("post_day"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(succeeded).alias("successes"),
            F.count_if(F.col("http_status").isNull()).alias("timeouts"),
            F.sum(latency).alias("total_latency"),
            F.count(latency).alias("timed_posts"),
        )
    )
    delivered = F.col("sequence_no").isNotNull() & (F.col("successes") > 0)
    first_day = F.min(F.when(delivered, F.col("post_day"))).over(
        Window.partitionBy("sequence_no")
    )
    duplicate_count = F.col("successes") - (F.col("post_day") == first_day).cast("int")
    return (
        daily_record_stats.withColumn(
            "doubles", F.when(delivered, duplicate_count).otherwise(0)
        )
        .groupBy("post_day")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("attempts", "successes", "timeouts")
            ),
            F.sum(F.col("attempts") - F.col("successes") - F.col("timeouts")).alias(
                "refusals"
            ),
            F.count("sequence_no").alias("record_count"),
            F.sum("doubles").alias("double_deliveries"),
            F.try_divide(F.sum("total_latency"), F.sum("timed_posts")).alias(
                "mean_latency_ms"
            ),
        )
    )


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the seconds from record arrival to first successful post."""
    records = read_table(spark, data_dir, "stream_records")
    return compute_daily_latency(
        records, read_table(spark, data_dir, "telemetry_posts")
    )


def compute_daily_latency(records: DataFrame, posts: DataFrame) -> DataFrame:
    first_successes = (
        posts.where(is_success(F.col("http_status")))
        .groupBy("sequence_no")
        .agg(F.min("posted_at").alias("posted_at"))
    )
    # Clamp to zero to handle clock skew: the gateway's clock can lag the stream's.
    delay = F.greatest(
        seconds_between(F.col("arrived_at"), F.col("posted_at")), F.lit(0.0)
    )
    return (
        records.join(first_successes, "sequence_no")
        .groupBy(utc_day(F.col("arrived_at")).alias("arrival_day"))
        .agg(
            F.count("*").alias("delivered_records"),
            *approx_percentiles(delay, 50, 95, 99),
        )
    )
