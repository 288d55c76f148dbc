"""Assemble columns into Spark ML feature vectors."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble numeric and boolean columns into a vector, replacing nulls with 0."""
    return array_to_vector(F.array(*map(_to_double_or_zero, features)))


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Compute a fitted model's linear predictor from the features it was trained on.

    Unlike ``model.transform``, this stays in whole-stage codegen. It also keeps the model out of task closures: a
    model references its session, which cannot be serialized once it has observed a write.
    """
    weights = model.coefficients.toArray().tolist()
    terms = (
        weight * _to_double_or_zero(feature)
        for weight, feature in zip(weights, features, strict=True)
    )
    return sum(terms, F.lit(model.intercept))


def _to_double_or_zero(feature: Column) -> Column:
    return F.coalesce(feature.cast("double"), F.lit(0.0))
