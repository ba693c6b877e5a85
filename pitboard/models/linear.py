"""Linear models fitted with MLlib and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitboard.sources.workspace import materialize_with_metrics, pin

# Models train on years up to and including this one, and score later years.
LAST_TRAINING_YEAR = 2021

# Predicted probabilities are clipped to at least this distance from 0 and 1.
_PROBABILITY_MARGIN = 1e-4


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a logistic regression on a boolean label and return its probability, strictly between 0 and 1.

    Duplicate examples are aggregated into one weighted row, so with low-cardinality features the cost
    of a solver pass does not grow with the data. Regularisation weakens as the example count grows.
    Falls back to the smoothed base rate unless the training data contains both classes.
    """
    weighted_df = train_df.groupBy(*features, label).agg(F.expr("count(*) AS weight"))
    weighted_df, metrics = materialize_with_metrics(
        pin,
        weighted_df,
        rows=F.sum("weight"),
        hits=F.expr(f"sum(if({label}, weight, 0))"),
    )
    row_count = metrics["rows"] or 0
    positive_count = metrics["hits"] or 0
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    estimator = LogisticRegression(regParam=1 / row_count, tol=1e-4, weightCol="weight")
    model = estimator.fit(
        _build_training_examples(weighted_df, features, label, "weight")
    )
    probability = 1 / (
        1 + F.exp(-_weighted_sum(features, model.coefficients, model.intercept))
    )
    return F.least(
        F.greatest(probability, F.lit(_PROBABILITY_MARGIN)),
        F.lit(1 - _PROBABILITY_MARGIN),
    )


def fit_ridge_regression(
    train_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a ridge regression and return its prediction. Returns the label itself if constant, or 0 with no labels."""
    row_count, min_label, max_label = train_df.agg(
        F.count("*"), F.min(label), F.max(label)
    ).first()
    if min_label == max_label:
        return F.lit(min_label or 0.0)
    model = LinearRegression(regParam=1 / row_count, solver="normal").fit(
        _build_training_examples(train_df, features, label)
    )
    return _weighted_sum(features, model.coefficients, model.intercept)


def to_feature_vector(features: Sequence[str | Column]) -> Column:
    """Assemble numeric columns into the ``features`` vector that MLlib expects."""
    return array_to_vector(F.array(*features).cast("array<double>")).alias("features")


def _build_training_examples(
    df: DataFrame, features: Sequence[str], label: str, *extra_cols: str
) -> DataFrame:
    return df.select(
        to_feature_vector(features),
        F.col(label).cast("double").alias("label"),
        *extra_cols,
    )


def _weighted_sum(
    features: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, weights, strict=True)
    )
    return sum(terms, F.lit(intercept))
