"""Detect and correct breakpoints in temperature series, such as those caused by a replaced sensor.

Nearby stations share their weather, so their difference series is stable unless one of them has a
break. The median over several neighbours isolates the station's own level shifts (after Menne and
Williams, "Homogenization of Temperature Series via Pairwise Comparisons", 2009). The comparison is
repeated against the neighbours' adjusted series, so that their breaks do not mask the station's.

Each series is packed into one row of arrays, with length bounded by the date range. Each pass is
one join to the neighbours and one aggregation; per-station change point detection runs in NumPy.
"""

import operator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.models.change_points import BreakCriteria, Series, find_change_points
from swelter.operators.enrich import add_heat
from swelter.operators.neighbourhood import NeighbourGraph
from swelter.operators.python_tasks import Batches, map_batches
from swelter.plans.history.station_days import (
    STATION_DAY_KEY,
    load_station_days,
    select_measured_days,
)
from swelter.plans.spatial.neighbours import nearest_stations
from swelter.sinks.output import JobOutput
from swelter.workspace import checkpoint

_BREAKS_TYPE = "array<struct<day int, shift double>>"
_BREAKS_ARROW_TYPE = pa.list_(pa.struct({"day": pa.int32(), "shift": pa.float64()}))


def homogenize_station_series(
    spark: SparkSession,
    data_dir: str,
    *,
    neighbours: int = 12,
    passes: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Write each station's breaks and return its history adjusted to its latest segment's level.

    Every station-day with a mean is returned, with its ``segment_no`` between breaks, the
    ``adjustment`` in °C, and the adjusted mean and heat index. ``checked`` is false for a station
    that has no coordinates or too few days with enough neighbours; its days are not adjusted.
    """
    station_days = checkpoint(
        load_station_days(spark, data_dir)
        .where(F.col("temp_mean").isNotNull())
        .select(*STATION_DAY_KEY, "temp_mean", "imputed", "humidity")
    )
    station_breaks = find_breaks(
        station_days, nearest_stations(spark, data_dir, neighbours=neighbours), passes
    )
    JobOutput(spark, output, "homogenize_station_series").table("breaks").replace(
        explode_breaks(station_breaks)
    )
    return adjust_history(station_days, station_breaks)


def find_breaks(
    station_days: DataFrame,
    neighbours: DataFrame,
    passes: int,
    criteria: BreakCriteria = BreakCriteria(),
) -> DataFrame:
    """Return one row per station that could be checked, with its ``breaks`` sorted by date."""
    readings = F.collect_list(
        F.struct(F.unix_date("obs_day").alias("day"), "temp_mean")
    )
    series = checkpoint(
        select_measured_days(station_days)
        .groupBy("station_code")
        .agg(F.sort_array(readings).alias("readings"))
        .select("station_code", "readings.day", "readings.temp_mean")
    )
    neighbour_graph = NeighbourGraph(neighbours)
    detect_breaks = partial(_find_breaks_in_batches, criteria)
    station_breaks = series.select(
        "station_code", F.array().cast(_BREAKS_TYPE).alias("breaks")
    )
    for _ in range(passes):
        known_breaks = F.coalesce("breaks", F.array()).alias("breaks")
        station_series = series.join(station_breaks, "station_code").select(
            "station_code", F.struct("day", "temp_mean", known_breaks).alias("own")
        )
        neighbour_series = (
            neighbour_graph.gather(station_series)
            .groupBy("station_code")
            .agg(F.collect_list("own").alias("witnesses"))
        )
        with_neighbours = station_series.join(neighbour_series, "station_code")
        station_breaks = checkpoint(
            map_batches(
                with_neighbours,
                detect_breaks,
                f"station_code string, breaks {_BREAKS_TYPE}",
            )
        )
    return station_breaks.where(F.col("breaks").isNotNull())


def explode_breaks(station_breaks: DataFrame) -> DataFrame:
    """Return one row per break: ``station_code``, the new segment's first day, and ``shift``."""
    return station_breaks.select("station_code", F.inline("breaks")).select(
        "station_code", F.date_from_unix_date("day").alias("break_day"), "shift"
    )


def adjust_history(station_days: DataFrame, station_breaks: DataFrame) -> DataFrame:
    """Add the shifts of all later breaks to each day, leaving the latest segment unchanged."""
    known_breaks = F.coalesce("breaks", F.array())
    later_breaks = F.filter(
        known_breaks, lambda change_point: change_point["day"] > F.unix_date("obs_day")
    )
    with_adjustments = station_days.join(
        station_breaks, "station_code", "left"
    ).withColumns(
        {
            "raw_mean": F.col("temp_mean"),
            "segment_no": F.size(known_breaks) - F.size(later_breaks) + 1,
            "adjustment": F.aggregate(later_breaks["shift"], F.lit(0.0), operator.add),
        }
    )
    adjusted = add_heat(
        with_adjustments.withColumn(
            "temp_mean", F.col("raw_mean") + F.col("adjustment")
        )
    )
    return adjusted.select(
        *STATION_DAY_KEY,
        F.col("breaks").isNotNull().alias("checked"),
        "segment_no",
        F.col("raw_mean").alias("temp_mean"),
        "adjustment",
        F.col("temp_mean").alias("adjusted_mean"),
        F.col("corrected_index").alias("adjusted_index"),
    )


def _find_breaks_in_batches(criteria: BreakCriteria, batches: Batches) -> Batches:
    for batch in batches:
        change_points = [
            find_change_points(
                _unpack_raw_series(station),
                [_unpack_adjusted_series(neighbour) for neighbour in neighbours.values],
                criteria,
            )
            for station, neighbours in zip(batch["own"], batch["witnesses"])
        ]
        breaks = pa.array(change_points, _BREAKS_ARROW_TYPE)
        yield pa.record_batch({"station_code": batch["station_code"], "breaks": breaks})


def _unpack_raw_series(packed: pa.StructScalar) -> Series:
    return Series(
        packed["day"].values.to_numpy(), packed["temp_mean"].values.to_numpy()
    )


def _unpack_adjusted_series(packed: pa.StructScalar) -> Series:
    days, readings = _unpack_raw_series(packed)
    shifts = (
        change_point["shift"] * (days < change_point["day"])
        for change_point in packed["breaks"].as_py()
    )
    return Series(days, sum(shifts, readings))
