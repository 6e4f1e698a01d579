"""Apply the daily jobs' heat calculations to the raw archive, without date or range validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.heat import formula_branch, to_fahrenheit
from swelter.functions.numbers import is_finite, round_hundredths
from swelter.operators.enrich import HeatRules, add_heat, enrich, uses_bad_number
from swelter.operators.stations import (
    DEFAULT_STATE,
    deduplicate_observations,
    in_state,
    filter_by_stations,
)
from swelter.sinks.output import JobOutput, whole_rows_as_rejects
from swelter.sources.tables import read_table


def enrich_observations(
    spark: SparkSession,
    data_dir: str,
    *,
    corrected_formula: bool = False,
    gapless_bands: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Impute missing means and add heat index and alert to every stored observation.

    Observations whose result would depend on NaN or infinity are written to the rejects instead.
    """
    observations = read_table(spark, data_dir, "observations")
    invalid = observations.where(uses_bad_number())
    rejects = whole_rows_as_rejects(invalid, "enrich", "bad_number", "response_pos")
    JobOutput(spark, output, "enrich_observations").rejects.append(rejects)
    rules = HeatRules(corrected_formula, gapless_bands)
    return enrich(observations.where(~uses_bad_number()), rules).select(
        "response_pos",
        "station_code",
        "obs_date",
        "temp_mean",
        "imputed",
        "humidity",
        "heat_index",
        "alert",
    )


def state_daily_heat(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    corrected_formula: bool = False,
    gapless_bands: bool = False,
) -> DataFrame:
    """Recompute the daily jobs' output for each of the state's stations on every stored day.

    As in those jobs, each day's first summary is used and duplicate catalog entries produce
    duplicate rows.
    """
    stations = in_state(read_table(spark, data_dir, "stations"), state)
    observations = read_table(spark, data_dir, "observations")
    return compute_daily_heat(
        stations, observations, HeatRules(corrected_formula, gapless_bands)
    )


def compute_daily_heat(
    stations: DataFrame, observations: DataFrame, rules: HeatRules
) -> DataFrame:
    # Deduplicate to one row per station-day first, so high-volume stations don't skew the join.
    station_observations = filter_by_stations(
        observations.drop("station_name"), stations
    )
    deduplicated = deduplicate_observations(station_observations).where(
        ~uses_bad_number()
    )
    joined = stations.select("catalog_pos", "station_code").join(
        deduplicated, "station_code"
    )
    return enrich(joined, rules).select(
        "catalog_pos",
        "obs_date",
        "station_code",
        "temp_mean",
        "humidity",
        "heat_index",
        "alert",
    )


def heat_formula_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deployed and standard heat index for every measured mean and humidity."""
    return compare_formulas(read_table(spark, data_dir, "observations")).select(
        "response_pos",
        "station_code",
        "temp_mean",
        "humidity",
        "branch",
        "heat_index",
        "corrected_index",
        "difference",
    )


def compare_formulas(readings: DataFrame) -> DataFrame:
    """Keep the rows with a finite mean and humidity; add both indexes, branch and difference."""
    temp_mean = F.col("temp_mean")
    humidity = F.col("humidity")
    return add_heat(
        readings.where(is_finite(temp_mean) & is_finite(humidity))
    ).withColumns(
        {
            "branch": formula_branch(to_fahrenheit(temp_mean), humidity),
            "difference": round_hundredths(
                F.col("heat_index") - F.col("corrected_index")
            ),
        }
    )
