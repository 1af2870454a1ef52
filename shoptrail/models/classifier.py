"""Shared logistic regression for binary classification."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import build_sum_aggs
from shoptrail.workspace import materialize

# Weight of two all-zero pseudo-examples, one per class, that keep the fit defined when a class is missing.
_PRIOR_WEIGHT = 0.01

# Features are logarithms and proportions, rounded to the nearest multiple of this value for training.
_RESOLUTION = 1 / 8


def fit(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    reg_param: float,
    rising: bool = False,
) -> LogisticRegressionModel:
    """Fit a logistic regression for the boolean `label` on `features`, with L2 penalty `reg_param`.

    If `rising` is true, coefficients are constrained to be non-negative.

    Examples with the same rounded features and label are aggregated into one weighted row, so none are
    dropped. The input is scanned once, and the optimizer iterates over a table that barely grows with it.
    """
    feature_names = [f"feature_{index}" for index in range(len(features))]
    rounded = [
        F.rint(feature.cast("double") / _RESOLUTION) * _RESOLUTION
        for feature in features
    ]
    classes = examples.sparkSession.range(2, numPartitions=1)
    prior = classes.select(
        *(F.lit(0.0) for _ in feature_names), F.col("id") > 0, F.lit(_PRIOR_WEIGHT)
    )
    weighted = (
        examples.select(*rounded, label, F.lit(1.0))
        .union(prior)
        .toDF(*feature_names, "label", "weight")
    )
    aggregated = materialize(
        weighted.groupBy(*feature_names, "label").agg(*build_sum_aggs("weight"))
    )
    training = aggregated.withColumns(
        {
            "features": array_to_vector(F.array(*feature_names)),
            "label": F.col("label").cast("double"),
        }
    )
    estimator = LogisticRegression(weightCol="weight", regParam=reg_param, tol=1e-5)
    if rising:
        estimator.setLowerBoundsOnCoefficients(
            Matrices.dense(1, len(feature_names), [0.0] * len(feature_names))
        )
    return estimator.fit(training)


def predict_probability(
    model: LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Return the predicted probability as a native expression, which supports codegen and avoids building vectors."""
    terms = zip(model.coefficients.toArray().tolist(), features, strict=True)
    return 1 / (
        1
        + F.exp(
            -sum(
                (weight * feature.cast("double") for weight, feature in terms),
                model.intercept,
            )
        )
    )
