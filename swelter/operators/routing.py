"""Routing enriched records to their stations' dashboard devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swelter.functions.wire import telemetry_url
from swelter.operators.records import is_accepted

UNKNOWN_STATION = "unknown_station"


def validate_routes(routes: DataFrame) -> DataFrame:
    """Return the route table, raising on duplicate stations, which would duplicate records."""
    duplicate = routes.groupBy("station_code").count().where(F.col("count") > 1).first()
    if duplicate is not None:
        raise ValueError(
            f"station {duplicate['station_code']!r} has {duplicate['count']} routes"
        )
    return routes.select("station_code", "device_token")


def route_records(enriched: DataFrame, routes: DataFrame, base_url: str) -> DataFrame:
    """Add the ``url`` to which each enriched record is posted.

    A record whose station has no route is rejected as unknown_station. Rejected records have no
    ``url``. The route table grows with the station network, so the join has no hint: Spark
    broadcasts the table while it is small, and otherwise splits partitions skewed by a hot key.
    """
    unknown_reason = F.when(F.col("device_token").isNull(), UNKNOWN_STATION)
    return (
        enriched.join(routes, "station_code", "left")
        .withColumn("reason", F.coalesce("reason", unknown_reason))
        .withColumn(
            "url", F.when(is_accepted(), telemetry_url(base_url, F.col("device_token")))
        )
        .drop("device_token")
    )
