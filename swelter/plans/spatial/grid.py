"""Aggregate station values on a latitude-longitude grid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.geo import grid_floor
from swelter.functions.heat import DANGER_THRESHOLD
from swelter.plans.history.directory import load_directory, filter_geolocated_stations
from swelter.plans.history.station_days import select_heat_index_days, load_station_days


def heat_map_grid(
    spark: SparkSession, data_dir: str, *, cell_degrees: float = 0.5
) -> DataFrame:
    """Compute the daily mean and maximum heat index of the stations in each grid cell."""
    station_days = load_station_days(spark, data_dir)
    return summarize_cells(station_days, load_directory(spark, data_dir), cell_degrees)


def summarize_cells(
    station_days: DataFrame, directory: DataFrame, cell_degrees: float
) -> DataFrame:
    station_cells = filter_geolocated_stations(directory).select(
        "station_code",
        grid_floor(F.col("latitude"), cell_degrees).alias("cell_south"),
        grid_floor(F.col("longitude"), cell_degrees).alias("cell_west"),
    )
    heat_index = F.col("corrected_index")
    return (
        select_heat_index_days(station_days)
        .join(station_cells, "station_code")
        .groupBy("cell_south", "cell_west", "obs_day")
        .agg(
            F.count("*").alias("station_count"),
            F.avg(heat_index).alias("mean_index"),
            F.max(heat_index).alias("max_index"),
            F.count_if(heat_index > DANGER_THRESHOLD).alias("danger_stations"),
        )
    )
