"""Filtering the stations and daily summaries that a job processes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swelter.functions.dates import parse_day
from swelter.operators.evaluation import with_columns_evaluated_once
from swelter.operators.lookup import broadcast_if_small
from swelter.operators.selection import first_per_key
from swelter.workspace import checkpoint

DEFAULT_STATE = "PE"
# The weather service has one catalog per station type.
STATION_TYPES = ("T", "M")


def in_state(stations: DataFrame, state: str) -> DataFrame:
    """Filter on an exact ``state`` match: case and whitespace matter, and null never matches."""
    return stations.where(F.col("state") == state)


def filter_by_station_type(
    stations: DataFrame, station_types: Sequence[str] = STATION_TYPES
) -> DataFrame:
    """Filter to the given station types. A station listed in two catalogs is not deduplicated."""
    return stations.where(F.col("station_type").isin(list(station_types)))


def filter_by_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Filter to the given stations, without shuffling ``df`` unless they are too many to broadcast."""
    station_codes = checkpoint(stations.select("station_code").distinct())
    return df.join(broadcast_if_small(station_codes), "station_code", "left_semi")


def filter_by_day(observations: DataFrame, day: Column) -> DataFrame:
    """Filter observations to ``day``. The string comparison is pushed down to the Parquet scan."""
    return observations.where(F.col("obs_date") == day.cast("string"))


def with_obs_day(summaries: DataFrame) -> DataFrame:
    """Add ``obs_day`` by strictly parsing the ``obs_date`` string; null if it is not a valid date."""
    return with_columns_evaluated_once(summaries, obs_day=parse_day(F.col("obs_date")))


def filter_valid_dates(summaries: DataFrame) -> DataFrame:
    return with_obs_day(summaries).where(F.col("obs_day").isNotNull())


def deduplicate_observations(observations: DataFrame) -> DataFrame:
    """Keep the first summary received per station and date string, even if it contains nulls."""
    dated = observations.where(F.col("obs_date").isNotNull())
    return first_per_key(dated, ["station_code", "obs_date"], ["response_pos"])
