"""Scoring with fitted linear models."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Column
) -> Column:
    """Build a model's linear predictor over a feature array as a native Spark expression.

    This avoids serializing the model, which retains its training summary, to the executors.
    """
    terms = (
        features[i] * float(weight)
        for i, weight in enumerate(model.coefficients.toArray())
    )
    return sum(terms, F.lit(model.intercept))
