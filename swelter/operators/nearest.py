"""Exact k-nearest-neighbour search on the sphere, without a cross join.

1. Stations with identical coordinates form one site. Ties go to the smallest station codes, so
   only a few stations per site are kept as candidates, however many share it.
2. Sites are sorted along a Z-order curve. The stations adjacent to a site on the curve are valid
   candidates, so their distance is an upper bound on that of its true neighbours. This bound is
   the site's search radius.
3. Each site searches the cubic grid whose cell size matches its radius: small cells where stations
   are dense, large ones where they are sparse. This is an equi-join on at most 27 cells.

The radius affects only the cost of the search, never its result. A cell contains few sites that
search at its level, since denser sites would have smaller radii. Each station is therefore a
candidate for a bounded number of sites per level, and the work is linear in the number of stations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swelter.functions.geo import AXES, great_circle_km, unit_vector
from swelter.workspace import checkpoint

SITE_KEY = ["latitude", "longitude"]

_UNIT_SPHERE_DIAMETER = 2.0
# Added to each search radius so that rounding can't exclude a neighbour. About 0.06 mm on Earth.
_ROUNDING_MARGIN = 1e-11
# Ratio of the cell width at one grid level to that at the next.
_LEVEL_RATIO = 4.0
_BITS_PER_WORD = 20


def find_nearest_neighbours(stations: DataFrame, k: int) -> DataFrame:
    """Find each station's ``k`` nearest neighbours, excluding itself; ties go to the smaller code.

    Expects unique ``station_code`` values with valid ``latitude`` and ``longitude``. Returns
    ``station_code``, ``rank_no``, ``neighbour_code`` and ``distance_km``.
    """
    stations = checkpoint(stations.select("station_code", *SITE_KEY))
    neighbours = F.filter(
        "nearest", lambda other: other["neighbour_code"] != F.col("station_code")
    )
    return (
        stations.join(_find_nearest_per_site(stations, k + 1), SITE_KEY)
        .select(
            "station_code",
            F.posexplode(F.slice(neighbours, 1, k)).alias("place", "other"),
        )
        .select(
            "station_code",
            (F.col("place") + 1).alias("rank_no"),
            "other.neighbour_code",
            "other.distance_km",
        )
    )


def build_candidate_pairs(stations: DataFrame, k: int) -> DataFrame:
    """Pair each site with the stations in its search cells, a superset of its ``k`` nearest."""
    candidates = checkpoint(
        _with_search_radius(_limit_stations_per_site(stations, k), k)
    )
    sites = candidates.where(F.col("place") == 1)
    levels = sites.agg(F.collect_set("level")).first()[0]

    probes = sites.select(*SITE_KEY, *AXES, "reach", "level")
    for axis in AXES:
        cell_bounds = (
            _cell_index(F.col(axis) + sign * F.col("reach")) for sign in (-1, 1)
        )
        probes = probes.withColumn(f"cell_{axis}", F.explode(F.sequence(*cell_bounds)))
    grid_index = candidates.withColumn(
        "level", F.explode(F.lit(levels).cast("array<int>"))
    ).select(
        "level",
        *(_cell_index(F.col(axis)).alias(f"cell_{axis}") for axis in AXES),
        F.struct("station_code", *SITE_KEY, *AXES).alias("other"),
    )
    return probes.join(grid_index, ["level", *(f"cell_{axis}" for axis in AXES)])


def _find_nearest_per_site(stations: DataFrame, k: int) -> DataFrame:
    """Return each site with a sorted array of its ``nearest`` stations, including its own."""
    distance = great_circle_km(
        *map(F.col, [*SITE_KEY, "other.latitude", "other.longitude"])
    )
    distance_window = Window.partitionBy(*SITE_KEY).orderBy(
        "distance_km", "neighbour_code"
    )
    nearest = (
        build_candidate_pairs(stations, k)
        .where(_chord_distance(F.col("other")) <= F.col("reach"))
        .withColumns(
            {"distance_km": distance, "neighbour_code": F.col("other.station_code")}
        )
        .withColumn("place", F.row_number().over(distance_window))
        .where(F.col("place") <= k)
        .groupBy(*SITE_KEY)
        .agg(F.collect_list(F.struct("distance_km", "neighbour_code")).alias("nearest"))
        .withColumn("nearest", F.sort_array("nearest"))
    )
    # Checkpoint, as Spark can't split a skewed partition in a join with an unmaterialized aggregate.
    return checkpoint(nearest)


def _limit_stations_per_site(stations: DataFrame, k: int) -> DataFrame:
    rank_in_site = F.row_number().over(
        Window.partitionBy(*SITE_KEY).orderBy("station_code")
    )
    return (
        stations.withColumn("place", rank_in_site)
        .where(F.col("place") <= k)
        .withColumns(unit_vector(*map(F.col, SITE_KEY)))
    )


def _with_search_radius(candidates: DataFrame, k: int) -> DataFrame:
    """Add ``reach``, a chord radius that covers ``k`` stations, and its grid ``level``."""
    z_order_cols = {"coarse_curve": _z_order(1), "fine_curve": _z_order(2)}
    z_order_window = (
        Window.partitionBy("stretch")
        .orderBy(*z_order_cols, "station_code")
        .rowsBetween(-2 * k, 2 * k)
    )
    distances = F.sort_array(F.transform("around", _chord_distance))
    radius = (
        F.coalesce(F.get(distances, k - 1), F.lit(_UNIT_SPHERE_DIAMETER))
        + _ROUNDING_MARGIN
    )
    return (
        candidates.withColumns(z_order_cols)
        .repartitionByRange(*z_order_cols)
        .withColumn("stretch", F.spark_partition_id())
        .withColumn("around", F.collect_list(F.struct(*AXES)).over(z_order_window))
        .withColumn("reach", radius)
        .withColumn("level", F.floor(-F.log(_LEVEL_RATIO, "reach")).cast("int"))
        .drop(*z_order_cols, "stretch", "around")
    )


def _z_order(word: int) -> Column:
    """Interleave the ``word``-th group of bits of each axis into a Z-order value."""
    num_buckets = 1 << _BITS_PER_WORD
    interleaved = F.lit(0)
    for axis in AXES:
        bits = (
            F.floor((F.col(axis) + 1) / (2 * _UNIT_SPHERE_DIAMETER) * num_buckets**word)
            % num_buckets
        )
        # Parsing binary digits as octal leaves two zero bits between them for the other axes.
        interleaved = interleaved * 2 + F.conv(F.bin(bits), 8, 10).cast("bigint")
    return interleaved


def _cell_index(coordinate: Column) -> Column:
    return F.floor(coordinate * F.pow(_LEVEL_RATIO, "level"))


def _chord_distance(other: Column) -> Column:
    return F.sqrt(sum(F.pow(F.col(axis) - other[axis], 2) for axis in AXES))
