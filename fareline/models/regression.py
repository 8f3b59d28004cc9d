"""Linear models that are fitted by MLlib and applied as plain column expressions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A small ridge penalty keeps the fit well-defined when features are collinear or the classes are separable.
_RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one weight per named feature."""

    intercept: float
    weights: Mapping[str, float]

    def score(self, features: Mapping[str, Column]) -> Column:
        """Return the prediction for a gaussian model, or the log-odds for a binomial model."""
        terms = (
            features[name].cast("double") * weight
            for name, weight in self.weights.items()
        )
        return sum(terms, F.lit(self.intercept))


def fit_linear(
    df: DataFrame, features: Mapping[str, Column], label: Column, family: str
) -> LinearModel:
    """Fit a 'gaussian' or 'binomial' model. Features must be non-null; empty input yields a model that always scores 0."""
    if df.isEmpty():
        return LinearModel(0.0, dict.fromkeys(features, 0.0))
    feature_vector = array_to_vector(
        F.array(*(value.cast("double") for value in features.values()))
    )
    training_data = df.select(
        feature_vector.alias("features"), label.cast("double").alias("label")
    )
    model = GeneralizedLinearRegression(
        family=family, regParam=_RIDGE_PENALTY, tol=1e-3
    ).fit(training_data)
    return LinearModel(
        model.intercept, dict(zip(features, map(float, model.coefficients)))
    )
