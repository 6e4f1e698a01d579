"""Interpolate a daily heat index surface with prediction intervals, using regression kriging.

Stations are first aggregated into grid cells, so a dense city costs no more than a single station.

Training needs no pairwise join of stations. The variance within a block of cells is half the mean
squared difference of all pairs in it, so pooled variances at increasing block sizes estimate the
variogram, and the pooled covariance with altitude gives the lapse rate. Each location is then
estimated from the surrounding cells, which keeps its kriging system small and bounded. Where too
few stations reported, progressively larger blocks are used, and the interval widens with distance.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.geo import AXES, EARTH_RADIUS_KM, unit_vector
from swelter.models.kriging import SurfaceModel, fit_surface_model, krige
from swelter.models.linear import load_parameters, save_parameters
from swelter.operators.python_tasks import Batches, map_batches
from swelter.plans.history.directory import load_directory, filter_geolocated_stations
from swelter.plans.history.station_days import select_heat_index_days, load_station_days
from swelter.sinks.output import JobOutput
from swelter.workspace import checkpoint

LOCATION_COLUMNS = ["latitude", "longitude", "altitude_m"]
CELL_KEY = ["cell_row", "cell_column"]
# Block widths, in cells, at which within-block variance is measured.
BLOCK_WIDTHS = (1, 2, 4, 8, 16)
# Valid station altitudes, in metres above sea level.
ALTITUDE_RANGE = (-500.0, 9000.0)
# The search around a location expands until it covers this many stations, or all that reported.
MIN_DONOR_STATIONS = 3
# Block width multiplier for each expansion of the search.
WIDENING_FACTOR = 3
# Half-width of a 95% prediction interval, in standard errors.
INTERVAL_Z_SCORE = 1.96


@dataclass(frozen=True)
class Grid:
    """A grid of square cells ``degrees`` wide, with a search radius of ``reach`` cells."""

    degrees: float = 0.5
    reach: int = 1

    def __post_init__(self):
        if self.reach < 1:
            raise ValueError("reach must be at least 1")

    def with_cell(self, locations: DataFrame) -> DataFrame:
        return locations.withColumns(
            {
                "cell_row": F.floor(F.col("latitude") / self.degrees),
                "cell_column": self._wrapped(
                    F.floor((F.col("longitude") + 180) / self.degrees)
                ),
                **unit_vector(F.col("latitude"), F.col("longitude")),
            }
        )

    def blocks(self, cells: DataFrame, width: int) -> DataFrame:
        """Replace each row's cell key with the key of its ``width`` by ``width`` block."""
        return cells.withColumns(
            {axis: F.floor(F.col(axis) / width) for axis in CELL_KEY}
        )

    def surroundings(self, blocks: DataFrame, width: int = 1) -> DataFrame:
        """Replicate each row to every block of the given width within ``reach`` of its block."""
        rows, columns = (
            F.sequence(F.col(axis) - self.reach, F.col(axis) + self.reach)
            for axis in CELL_KEY
        )
        columns = F.array_distinct(
            F.transform(columns, lambda c: self._wrapped(c, width))
        )
        blocks = blocks.withColumn("cell_row", F.explode(rows))
        return blocks.withColumn("cell_column", F.explode(columns))

    def centres_near(self, locations: DataFrame) -> DataFrame:
        """Return the centres of all cells within ``reach`` of any location."""
        return self._centres(
            self.surroundings(self.with_cell(locations)).select(*CELL_KEY).distinct()
        )

    def centres_in(self, spark: SparkSession, area: Sequence[float]) -> DataFrame:
        """Return the centres of cells intersecting a (south, west, north, east) bounding box."""
        south, west, north, east = area
        east += 360 * (east < west)
        first, last = (
            F.lit(floor((longitude + 180) / self.degrees)) for longitude in (west, east)
        )
        rows = spark.range(floor(south / self.degrees), floor(north / self.degrees) + 1)
        columns = F.array_distinct(
            F.transform(F.sequence(first, last), lambda c: self._wrapped(c))
        )
        return self._centres(rows.select("id", F.explode(columns)).toDF(*CELL_KEY))

    def _centres(self, cells: DataFrame) -> DataFrame:
        return cells.select(
            ((F.col("cell_row") + 0.5) * self.degrees).alias("latitude"),
            ((F.col("cell_column") + 0.5) * self.degrees - 180).alias("longitude"),
            F.lit(None).cast("double").alias("altitude_m"),
        ).where(F.col("latitude").between(-90, 90))

    def _wrapped(self, column: Column, width: int = 1) -> Column:
        return F.pmod(column, F.lit(ceil(round(360 / self.degrees) / width)))


def heat_surface_with_uncertainty(
    spark: SparkSession,
    data_dir: str,
    *,
    cell_degrees: float = Grid.degrees,
    reach_cells: int = Grid.reach,
    area: Sequence[float] | None = None,
    retrain: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Estimate the heat index and its 95% interval at each cell centre for each day with a reading.

    The map covers ``area`` (south, west, north, east), by default the cells around all stations.
    """
    job_output = JobOutput(spark, output, "heat_surface_with_uncertainty")
    grid = Grid(cell_degrees, reach_cells)
    stations = filter_geolocated_stations(load_directory(spark, data_dir))
    cell_days = checkpoint(
        aggregate_by_cell(load_station_days(spark, data_dir), stations, grid)
    )
    if retrain:
        save_parameters(asdict(train_surface_model(cell_days)), job_output, "model")
    model = SurfaceModel(**load_parameters(job_output, "model"))
    centres = grid.centres_in(spark, area) if area else grid.centres_near(stations)
    return estimate_at_locations(centres, cell_days, model, grid).drop("altitude_m")


def aggregate_by_cell(
    station_days: DataFrame, stations: DataFrame, grid: Grid
) -> DataFrame:
    """Compute the sufficient statistics for training and kriging, per cell and day."""
    valid_altitude = F.when(
        F.col("altitude_m").between(*ALTITUDE_RANGE), F.col("altitude_m")
    )
    mean_altitude = stations.agg(F.avg(valid_altitude)).scalar()
    gridded_stations = grid.with_cell(stations).withColumn(
        "altitude", F.coalesce(valid_altitude, mean_altitude, F.lit(0.0))
    )
    heat = F.col("corrected_index")
    altitude = F.col("altitude")
    return (
        select_heat_index_days(station_days)
        .join(gridded_stations, "station_code")
        .groupBy(*CELL_KEY, "obs_day")
        .agg(
            F.count("*").alias("stations"),
            F.sum(heat).alias("heat"),
            *(F.sum(name).alias(name) for name in ("altitude", *AXES)),
            F.sum(heat * heat).alias("heat_heat"),
            F.sum(heat * altitude).alias("heat_altitude"),
            F.sum(altitude * altitude).alias("altitude_altitude"),
        )
    )


def train_surface_model(cell_days: DataFrame) -> SurfaceModel:
    """Compute pooled within-block covariances for each block width and fit the model to them."""
    count = F.col("stations")
    dof = F.sum(count - 1)

    def covariance(left: str, right: str) -> Column:
        centred = F.col(f"{left}_{right}") - F.col(left) * F.col(right) / count
        return (F.sum(centred) / dof).alias(f"{left}_{right}")

    # The squared norms of the unit vectors sum to the station count.
    position_var = (
        F.sum(count - sum(F.col(axis) * F.col(axis) for axis in AXES) / count) / dof
    )
    sum_columns = [
        name for name in cell_days.columns if name not in (*CELL_KEY, "obs_day")
    ]
    block_stats = (
        cell_days.withColumn("width", F.explode(F.lit(list(BLOCK_WIDTHS))))
        .groupBy(
            "width",
            "obs_day",
            *(F.floor(F.col(axis) / F.col("width")) for axis in CELL_KEY),
        )
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .where(count > 1)
        .groupBy("width")
        .agg(
            dof.alias("freedom"),
            (EARTH_RADIUS_KM * F.sqrt(2 * F.abs(position_var))).alias("distance_km"),
            covariance("heat", "heat"),
            covariance("heat", "altitude"),
            covariance("altitude", "altitude"),
        )
        .toArrow()
        .sort_by("width")
    )
    if block_stats.num_rows == 0:
        return SurfaceModel()
    return fit_surface_model(
        {name: block_stats[name].to_numpy() for name in block_stats.column_names}
    )


def estimate_at_locations(
    locations: DataFrame, cell_days: DataFrame, model: SurfaceModel, grid: Grid
) -> DataFrame:
    """Estimate the heat index at each location for each day on which any station reported.

    ``locations`` has ``latitude``, ``longitude`` and a nullable ``altitude_m``. The prediction
    interval is for a station reading at that location, so it includes station-level noise.
    """
    with_donors = _with_donors(
        grid.with_cell(locations.select(*LOCATION_COLUMNS).distinct()), cell_days, grid
    )
    estimates = map_batches(
        with_donors.withColumns(unit_vector(F.col("latitude"), F.col("longitude"))),
        partial(_krige_batches, model),
        "latitude double, longitude double, altitude_m double, obs_day date, "
        "station_count bigint, estimated_index double, standard_error double",
    )
    estimate = F.col("estimated_index")
    margin = INTERVAL_Z_SCORE * F.col("standard_error")
    return estimates.withColumns(
        {"lower_95": estimate - margin, "upper_95": estimate + margin}
    )


def _with_donors(locations: DataFrame, cell_days: DataFrame, grid: Grid) -> DataFrame:
    """Join each location and day to the smallest surrounding blocks with enough stations."""
    required_stations = F.least(F.sum("stations"), F.lit(MIN_DONOR_STATIONS)).alias(
        "needed"
    )
    daily_minimums = cell_days.groupBy("obs_day").agg(required_stations)
    # The size of this list is bounded by the date range.
    calendar = daily_minimums.agg(
        F.collect_list(F.struct("obs_day", "needed"))
    ).scalar()
    pending = locations.withColumn("days", calendar).select(
        *LOCATION_COLUMNS, *CELL_KEY, F.inline("days")
    )
    means = [
        (F.sum(name) / F.sum("stations")).alias(name)
        for name in ("heat", "altitude", *AXES)
    ]
    donor = F.struct(F.sum("stations").alias("stations"), *means).alias("donor")
    has_enough_stations = F.coalesce("stations", F.lit(0)) >= F.col("needed")

    matched, width = [], 1
    while not matched or not pending.isEmpty():
        donors = grid.blocks(cell_days, width).groupBy(*CELL_KEY, "obs_day").agg(donor)
        nearby_donors = (
            grid.surroundings(donors, width)
            .groupBy(*CELL_KEY, "obs_day")
            .agg(
                F.collect_list("donor").alias("donors"),
                F.sum("donor.stations").alias("stations"),
            )
        )
        pending_by_block = grid.blocks(
            pending.withColumn("cell", F.struct(*CELL_KEY)), width
        )
        joined = checkpoint(
            pending_by_block.join(
                nearby_donors.hint("merge"), [*CELL_KEY, "obs_day"], "left"
            )
        )
        matched.append(
            joined.where(has_enough_stations).select(
                *LOCATION_COLUMNS, "obs_day", "donors"
            )
        )
        pending = joined.where(~has_enough_stations).select(
            *LOCATION_COLUMNS, "cell.*", "obs_day", "needed"
        )
        width *= WIDENING_FACTOR
    return reduce(DataFrame.union, matched)


def _krige_batches(model: SurfaceModel, batches: Batches) -> Batches:
    """Group kriging systems by donor count and solve each group as one stack of matrices."""
    for batch in batches:
        donor_counts = batch["donors"].value_lengths().to_numpy()
        for donor_count in np.unique(donor_counts):
            group = batch.filter(donor_counts == donor_count)
            flat_donors = pa.RecordBatch.from_struct_array(group["donors"].flatten())
            donors = {
                name: np.reshape(flat_donors[name], (-1, donor_count))
                for name in flat_donors.schema.names
            }
            targets = {name: np.asarray(group[name]) for name in ("altitude_m", *AXES)}
            keys = {name: group[name] for name in (*LOCATION_COLUMNS, "obs_day")}
            yield pa.record_batch(keys | krige(model, targets, donors))
