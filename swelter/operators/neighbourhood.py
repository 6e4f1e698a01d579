"""Joining each station to its neighbours' data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swelter.functions.dates import month_start
from swelter.workspace import checkpoint

STATIONS_PER_SALT_BUCKET = 256


class NeighbourGraph:
    """Edges from each ``station_code`` to its few ``neighbour_code``s, salted for joining.

    When many stations share a site, they all have the same few neighbours. Joining on such a hub
    fans out to far more rows than the join reads, so Spark's skew handling, which is based on
    input size, would miss it. The join is salted instead: each hub gets as many salt buckets
    (the ``lanes`` column) as it needs, and every other station gets one.
    """

    def __init__(
        self, neighbours: DataFrame, stations_per_bucket: int = STATIONS_PER_SALT_BUCKET
    ):
        self._hubs = checkpoint(
            neighbours.groupBy("neighbour_code")
            .agg(F.ceil(F.count("*") / stations_per_bucket).alias("lanes"))
            .where(F.col("lanes") > 1)
        )
        self._links = self._in_lanes(
            neighbours, F.pmod(F.xxhash64("station_code"), "lanes")
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Join each station to its neighbours' rows in ``df``, keeping the edge columns."""
        neighbour_rows = df.withColumnRenamed("station_code", "neighbour_code")
        replicated = self._in_lanes(
            neighbour_rows, F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        )
        # Broadcasting either side would leave all of a hub's salt buckets in one task.
        return (
            self._links.hint("merge")
            .join(replicated, ["neighbour_code", "lane"])
            .drop("lane")
        )

    def with_same_day_values(self, daily: DataFrame, values: DataFrame) -> DataFrame:
        """Add ``nearby``: the neighbours' same-day ``value`` and ``distance_km``, sorted by value.

        Both inputs must have at most one row per ``station_code`` and ``obs_day``. Series are
        shuffled as one row per station and month. This replicates about a thirtieth as many rows,
        and limits each group to one month of values from a few neighbours.
        """
        series = _collect_by_month(values, "obs_day", "value").select(
            "station_code", "month", F.map_from_entries("days").alias("series")
        )
        neighbour_series = (
            self.gather(series)
            .groupBy("station_code", "month")
            .agg(F.collect_list(F.struct("distance_km", "series")).alias("offers"))
        )

        def with_nearby(day: Column) -> Column:
            readings = F.transform(
                F.coalesce("offers", F.array()),
                lambda neighbour: F.struct(
                    neighbour["series"][day["obs_day"]].alias("value"),
                    neighbour["distance_km"].alias("distance_km"),
                ),
            )
            non_null_readings = F.filter(
                readings, lambda reading: reading["value"].isNotNull()
            )
            return day.withField("nearby", F.sort_array(non_null_readings))

        monthly = _collect_by_month(daily, *daily.columns).join(
            neighbour_series, ["station_code", "month"], "left"
        )
        return monthly.select(F.inline(F.transform("days", with_nearby)))

    def _in_lanes(self, df: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = df.join(self._hubs, "neighbour_code", "left").fillna(
            {"lanes": 1}
        )
        return with_bucket_counts.withColumn("lane", salt).drop("lanes")


def _collect_by_month(daily: DataFrame, *columns: str) -> DataFrame:
    grouped = daily.groupBy("station_code", month_start("obs_day").alias("month"))
    return grouped.agg(F.collect_list(F.struct(*columns)).alias("days"))
