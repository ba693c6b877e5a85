"""Document quality scoring with regularised quadratic discriminant analysis (QDA).

Each class is modelled as a multivariate Gaussian over the features from ``compute_text_statistics``.
The score is the posterior probability of the good class and depends only on the text. Texts are read
once and never shuffled: labels are joined to the narrow statistics table, and the model is fitted
from moments aggregated over all labelled rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.llm.arrays import list_array
from pitboard.llm.corpus import read_documents, text_or_empty
from pitboard.llm.runtime import ColumnBatch, map_partitions, map_text_batches
from pitboard.llm.text_statistics import STATISTICS, compute_text_statistics
from pitboard.operators.skew import join_aggregated
from pitboard.sources.tables import table_path
from pitboard.sources.workspace import stage

_NUM_FEATURES = len(STATISTICS)
# Added to every variance so that a constant feature does not make the covariance matrix singular.
_MIN_VARIANCE = 1e-4
_NUM_FOLDS = 5


@dataclass(frozen=True)
class Gaussian:
    """Multivariate Gaussian for one class. The Cholesky factor is computed lazily on the worker and cached."""

    mean: np.ndarray
    covariance: np.ndarray

    @cached_property
    def _factor(self) -> np.ndarray:
        return np.linalg.cholesky(self.covariance)

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density, up to a constant shared by all classes.

        The Mahalanobis distance is computed by forward substitution.
        """
        whitened = (features - self.mean).T.copy()
        for i, factor_row in enumerate(self._factor):
            whitened[i] = (whitened[i] - factor_row[:i] @ whitened[:i]) / factor_row[i]
        return -0.5 * (whitened**2).sum(axis=0) - np.log(self._factor.diagonal()).sum()


@dataclass(frozen=True)
class QualityClassifier:
    """Binary QDA model: one Gaussian per class and the prior log odds of the good class."""

    bad: Gaussian
    good: Gaussian
    prior: float

    def score(self, statistics_df: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and a ``score`` in [0, 1] for each row from ``compute_document_statistics``."""

        def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            for batch in batches:
                features = _to_feature_matrix(batch)
                log_odds = (
                    self.prior
                    + self.good.log_density(features)
                    - self.bad.log_density(features)
                )
                yield {
                    "doc_id": batch["doc_id"],
                    "score": np.exp(-np.logaddexp(0, -log_odds)),
                }

        return map_partitions(
            statistics_df.select("doc_id", "statistics"),
            score_partition,
            "doc_id long, score double",
        )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``statistics``, in ``STATISTICS`` order. Null text is treated as empty."""

    def compute_batch_statistics(batch: pa.RecordBatch) -> ColumnBatch:
        values = compute_text_statistics(batch["text"]).ravel()
        return {
            "doc_id": batch["doc_id"],
            "statistics": list_array(values, np.arange(len(batch) + 1) * _NUM_FEATURES),
        }

    texts_df = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    return map_text_batches(
        texts_df, compute_batch_statistics, "doc_id long, statistics array<double>"
    )


def train_quality_classifier(
    statistics_df: DataFrame,
    labels_df: DataFrame,
    pooling: float = 0.5,
    shrinkage: float = 0.05,
) -> QualityClassifier:
    """Fit a classifier to the rows from ``compute_document_statistics`` that have a ``quality`` label of 0 or 1.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards its own diagonal
    by ``shrinkage``. Labels are deduplicated and joined on ``doc_id``; a document with both labels counts in
    both classes. If either class has no rows, every document scores (good rows + 1) / (all rows + 2).
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError("pooling and shrinkage must lie between 0 and 1")
    valid_labels_df = (
        labels_df.select("doc_id", F.col("quality").cast("int"))
        .filter("quality IN (0, 1)")
        .distinct()
    )
    labelled_df = join_aggregated(
        statistics_df.select("doc_id", "statistics"), valid_labels_df, ["doc_id"]
    )
    moments = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    partial_moments_df = map_partitions(
        labelled_df, _compute_class_moments, "cell int, total double"
    )
    for flat_index, total in partial_moments_df.groupBy("cell").sum("total").collect():
        moments.flat[flat_index] = total

    counts = moments[:, 0, 0]
    prior = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        return QualityClassifier(
            *[Gaussian(np.zeros(_NUM_FEATURES), np.eye(_NUM_FEATURES))] * 2, prior
        )
    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None] - means[:, :, None] * means[:, None]
    )
    covariances = (1 - pooling) * covariances + pooling * np.average(
        covariances, axis=0, weights=counts
    )
    covariances = (1 - shrinkage) * covariances + (
        shrinkage * covariances + _MIN_VARIANCE
    ) * np.eye(_NUM_FEATURES)
    return QualityClassifier(*map(Gaussian, means, covariances), prior)


def is_held_out() -> Column:
    """Return whether a row is in the 20% holdout set, chosen by hashing ``doc_id``. Null IDs are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % _NUM_FOLDS
    ).eqNullSafe(0)


def quality_score_report(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Return every document's quality score and prediction, from a classifier trained without the holdout set."""
    statistics_df = stage(compute_document_statistics(read_documents(spark, data_dir)))
    train_labels_df = spark.read.parquet(table_path(data_dir, "labels")).filter(
        ~is_held_out()
    )
    scores_df = train_quality_classifier(statistics_df, train_labels_df).score(
        statistics_df
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return scores_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(-1, _NUM_FEATURES)


def _compute_class_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """Accumulate a partition's Gram matrix for each class and yield the nonzero entries.

    A leading column of ones makes each matrix include the row count and the feature sums.
    """
    moments = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    for batch in batches:
        design_matrix = np.hstack([np.ones((len(batch), 1)), _to_feature_matrix(batch)])
        for label, class_moments in enumerate(moments):
            class_rows = design_matrix[batch["quality"].to_numpy() == label]
            class_moments += class_rows.T @ class_rows
    yield {"cell": np.flatnonzero(moments), "total": moments[moments != 0]}
