"""Deduplicate overlapping and conflicting catalogs into one entry per station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.operators.stations import STATION_TYPES
from swelter.sinks.output import JobOutput, whole_rows_as_rejects
from swelter.sources.tables import read_table


def station_directory(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write one entry per station, with conflicts flagged. Entries without a code are rejected."""
    stations = read_table(spark, data_dir, "stations")
    job = JobOutput(spark, output, "station_directory")
    missing_code = stations.where(F.col("station_code").isNull())
    job.rejects.append(
        whole_rows_as_rejects(missing_code, "catalog", "no_station_code", "catalog_pos")
    )
    return job.table("stations").replace(build_directory(stations).drop("altitude_m"))


def build_directory(stations: DataFrame) -> DataFrame:
    """Deduplicate stations by first entry. Coordinates are kept only if both are in range."""
    first_entry = {name: F.min_by(name, "catalog_pos") for name in stations.columns}
    has_valid_coords = first_entry["latitude"].between(-90, 90) & first_entry[
        "longitude"
    ].between(-180, 180)
    in_catalog_flags = [
        F.bool_or(F.col("station_type") == station_type)
        for station_type in STATION_TYPES
    ]
    return (
        stations.where(F.col("station_code").isNotNull())
        .groupBy("station_code")
        .agg(
            first_entry["state"].alias("state"),
            first_entry["station_name"].alias("station_name"),
            F.when(has_valid_coords, first_entry["latitude"]).alias("latitude"),
            F.when(has_valid_coords, first_entry["longitude"]).alias("longitude"),
            first_entry["altitude_m"].alias("altitude_m"),
            F.count("*").alias("entries"),
            F.least(*in_catalog_flags).alias("in_both_catalogs"),
            (~F.min("state").eqNullSafe(F.max("state"))).alias("state_conflict"),
        )
    )


def load_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_directory(read_table(spark, data_dir, "stations"))


def filter_geolocated_stations(directory: DataFrame) -> DataFrame:
    return directory.where(F.col("latitude").isNotNull())


def with_state(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add each row's ``state``; null if the station has no state or is not in the directory."""
    return df.join(directory.select("station_code", "state"), "station_code", "left")
