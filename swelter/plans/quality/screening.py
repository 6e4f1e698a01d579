"""Validation of raw observations, which the heat-index jobs accept unchecked."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.dates import parse_day
from swelter.functions.wire import READINGS
from swelter.operators.enrich import is_plausible
from swelter.sources.tables import read_table


def reading_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored observation and failed quality check."""
    return flag_observations(read_table(spark, data_dir, "observations"))


def flag_observations(observations: DataFrame) -> DataFrame:
    """Flag invalid observations, deduplicating last so only the few flagged rows are shuffled."""
    conditions = _fault_conditions()
    flags = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return (
        observations.where(F.greatest(*conditions.values()))
        .select(
            "response_pos", F.explode(flags).alias("flag"), "station_code", "obs_date"
        )
        .where(F.col("flag").isNotNull())
        .distinct()
    )


def _fault_conditions() -> dict[str, Column]:
    mean = F.col("temp_mean")
    low = F.col("temp_min")
    high = F.col("temp_max")
    extremes_plausible = is_plausible("temp_min") & is_plausible("temp_max")
    all_plausible = extremes_plausible & is_plausible("temp_mean")
    return {
        "bad_date": parse_day(F.col("obs_date")).isNull(),
        "no_readings": F.coalesce(*READINGS).isNull(),
        "temperature_range": ~all_plausible,
        "humidity_range": ~is_plausible("humidity"),
        "min_above_max": extremes_plausible & (low > high),
        "mean_outside_extremes": all_plausible
        & (low <= high)
        & ~mean.between(low, high),
    }
