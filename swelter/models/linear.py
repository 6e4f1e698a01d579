"""Linear models, trained with MLlib and applied as plain column expressions.

Scoring needs no vectors or UDFs, so it runs in generated code and also works on streams. Each model
is stored as a human-readable, single-row table.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swelter.functions.dates import year_angle
from swelter.sinks.output import JobOutput
from swelter.workspace import cached

TRAINING_CUTOFF = date(2023, 9, 1)

# Just enough regularization to keep the fit well defined when features are collinear.
RIDGE = 1e-4
# Further digits are floating-point noise from the summation order across tasks.
WEIGHT_DECIMALS = 8


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Mapping[str, Column],
        label: Column,
        family: str = "gaussian",
    ) -> "LinearModel":
        """Fit least squares, or logistic regression if binomial. Empty input gives all zeros."""
        feature_array = F.array(
            *(feature.cast("double") for feature in features.values())
        )
        examples = df.select(
            feature_array.alias("values"), label.cast("double").alias("label")
        )
        with cached(examples):
            min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
            if min_label is None or (min_label == max_label and family == "gaussian"):
                return cls(min_label or 0.0, dict.fromkeys(features, 0.0))
            training_data = examples.withColumn(
                "features", array_to_vector(F.col("values"))
            )
            fitted = GeneralizedLinearRegression(family=family, regParam=RIDGE).fit(
                training_data
            )
        weights = [
            round(float(weight), WEIGHT_DECIMALS) for weight in fitted.coefficients
        ]
        return cls(
            round(fitted.intercept, WEIGHT_DECIMALS), dict(zip(features, weights))
        )

    @classmethod
    def load(cls, output: JobOutput, name: str) -> "LinearModel":
        weights = load_parameters(output, name)
        return cls(weights.pop("intercept"), weights)

    def save(self, output: JobOutput, name: str) -> None:
        save_parameters({"intercept": self.intercept, **self.weights}, output, name)

    def score(self, features: Mapping[str, Column]) -> Column:
        terms = (features[name] * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))


def season_features() -> dict[str, Column]:
    angle = year_angle("obs_day")
    return {"season_cos": F.cos(angle), "season_sin": F.sin(angle)}


def save_parameters(
    parameters: Mapping[str, float | None], output: JobOutput, name: str
) -> None:
    columns = [
        F.lit(value).cast("double").alias(key) for key, value in parameters.items()
    ]
    output.table(name).replace(output.spark.range(1, numPartitions=1).select(*columns))


def load_parameters(output: JobOutput, name: str) -> dict[str, float | None]:
    return output.table(name).read().first().asDict()
