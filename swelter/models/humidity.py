"""Impute humidity from temperatures, for days that would otherwise have no heat index.

Hot days with a wide temperature range are dry. A pooled regression fits this across the network. A
within-station regression fits it on daily anomalies from each station's own averages. The two are
blended, and the within-station model gets more weight the more history a station has.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.numbers import clamp
from swelter.models.linear import TRAINING_CUTOFF, LinearModel, season_features
from swelter.operators.enrich import PLAUSIBLE_RANGES, half_range
from swelter.plans.history.station_days import STATION_DAY_KEY, load_station_days
from swelter.sinks.output import JobOutput
from swelter.workspace import checkpoint

PREDICTORS = ("temp_mean", "temp_range", "season_cos", "season_sin")
# Days of history at which the within-station and network models have equal weight.
PRIOR_WEIGHT_DAYS = 3
# In °C. A wider range indicates a spike in the minimum or maximum and does not predict humidity.
MAX_PLAUSIBLE_TEMP_RANGE = 25.0


@dataclass(frozen=True)
class HumidityModel:
    network: LinearModel
    within_station: LinearModel
    station_averages: DataFrame

    @classmethod
    def fit(cls, station_days: DataFrame) -> "HumidityModel":
        labelled_days = station_days.where(F.col("humidity").isNotNull())
        averages = checkpoint(
            labelled_days.groupBy("station_code").agg(
                F.count("*").alias("history_days"),
                *(
                    F.avg(name).alias(f"usual_{name}")
                    for name in ("humidity", *PREDICTORS)
                ),
            )
        )
        with_averages = labelled_days.join(averages, "station_code")
        return cls(
            LinearModel.fit(labelled_days, _features(F.col), F.col("humidity")),
            LinearModel.fit(with_averages, _features(_anomaly), _anomaly("humidity")),
            averages,
        )

    @classmethod
    def load(cls, output: JobOutput) -> "HumidityModel":
        return cls(
            LinearModel.load(output, "network_model"),
            LinearModel.load(output, "station_model"),
            output.table("station_averages").read(),
        )

    def save(self, output: JobOutput) -> None:
        self.network.save(output, "network_model")
        self.within_station.save(output, "station_model")
        output.table("station_averages").replace(self.station_averages)

    def predict(self, station_days: DataFrame) -> DataFrame:
        """Add ``predicted_humidity``, and the historical average as ``baseline_humidity``."""
        history_days = F.col("history_days")
        station_mean = F.col("usual_humidity")
        network_mean = self.station_averages.agg(
            F.sum(station_mean * history_days) / F.sum(history_days)
        ).scalar()
        network_estimate = self.network.score(_features(F.col))
        station_estimate = station_mean + self.within_station.score(_features(_anomaly))
        station_weight = history_days / (history_days + PRIOR_WEIGHT_DAYS)
        blended = F.coalesce(
            station_weight * station_estimate + (1 - station_weight) * network_estimate,
            network_estimate,
        )
        return station_days.join(
            self.station_averages, "station_code", "left"
        ).withColumns(
            {
                "baseline_humidity": F.coalesce(station_mean, network_mean),
                "predicted_humidity": clamp(blended, *PLAUSIBLE_RANGES["humidity"]),
            }
        )


def learn_missing_humidity(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    retrain: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Estimate the humidity of each day from ``cutoff`` onward that has a mean temperature."""
    job_output = JobOutput(spark, output, "learn_missing_humidity")
    station_days = checkpoint(
        build_humidity_predictors(load_station_days(spark, data_dir))
    )
    if retrain:
        HumidityModel.fit(station_days.where(F.col("obs_day") < cutoff)).save(
            job_output
        )
    predictions = HumidityModel.load(job_output).predict(
        station_days.where(F.col("obs_day") >= cutoff)
    )
    return predictions.select(
        *STATION_DAY_KEY, "humidity", "baseline_humidity", "predicted_humidity"
    )


def build_humidity_predictors(station_days: DataFrame) -> DataFrame:
    temp_range = 2 * half_range()
    plausible_range = F.when(temp_range <= MAX_PLAUSIBLE_TEMP_RANGE, temp_range)
    return (
        station_days.where(F.col("temp_mean").isNotNull())
        .withColumns({"temp_range": plausible_range, **season_features()})
        .select(*STATION_DAY_KEY, "humidity", *PREDICTORS)
    )


def _anomaly(name: str) -> Column:
    return F.col(name) - F.col(f"usual_{name}")


def _features(get_predictor) -> dict[str, Column]:
    # When the range is missing, the estimate has to rely more on the mean temperature.
    range_missing = get_predictor("temp_range").isNull().cast("double")
    return {
        name: F.coalesce(get_predictor(name), F.lit(0.0)) for name in PREDICTORS
    } | {
        "no_range": range_missing,
        "mean_without_range": range_missing * get_predictor("temp_mean"),
    }
