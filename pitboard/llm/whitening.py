"""PCA whitening: project embeddings onto their principal components, each scaled to unit variance.

Values are first quantized by rounding down to a fixed grid, so every sum over the table is an integer.
Tasks compute these sums exactly, so the fit is independent of partitioning and row order, and a constant
offset on all values cancels without loss of precision. ``exact_eigen`` then computes the components.

Rows are dropped if the vector is null or contains a null or non-finite value. All other rows are used,
including duplicates and rows with a null id. Vectors are zero-padded to the length of the longest one,
and quantized values are clipped to +/- 2 ** 61.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.llm.exact_eigen import leading_eigenpairs
from pitboard.llm.runtime import ColumnBatch, map_partitions
from pitboard.sources.tables import table_path

_GRID_BOUND = 2.0**61
# At these sizes a batch's sum of limb products is exact in float64, so fast floating-point matmul is safe to use.
_LIMB_BITS, _BATCH_ROWS = 20, 1 << 12
_DIGIT_BITS = 32
# Up to this width, computing the components on the driver is faster than launching tasks.
_NARROW_MAX_WIDTH = 96


@dataclass(frozen=True)
class WhiteningModel:
    """A model fitted to ``count`` vectors quantized in steps of 1 / ``scale``, with quantized column totals ``sums``.

    The columns of ``components`` are unit vectors, sorted by descending ``variances``. ``explained`` holds each
    component's explained variance ratio.
    """

    scale: int
    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, embeddings: DataFrame) -> DataFrame:
        """Return each valid row's ``vec_id``, ``whitened`` vector and ``deviation``, in one pass without a shuffle.

        The deviation is the exact squared norm of count * vector - sums, or null if it overflows int64.
        Dimensions beyond the fitted width are ignored.
        """
        rows = embeddings.select(F.col("vec_id").cast("long"), "embedding")
        return map_partitions(
            rows, self._whiten, "vec_id long, whitened array<double>, deviation long"
        )

    def _whiten(self, batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        divisor = max(self.count, 1)
        projection = self.components / np.sqrt(self.variances)
        mean_floor = (self.sums // divisor).astype(np.int64)
        remainders = (self.sums % divisor).astype(np.int64)
        for rows, quantized in _quantize_batches(batches, self.scale, len(self.sums)):
            centred = quantized - mean_floor
            whitened = (centred - remainders / divisor) @ projection
            yield {
                "vec_id": rows["vec_id"],
                "whitened": pa.ListArray.from_arrays(
                    np.arange(len(quantized) + 1) * whitened.shape[1], whitened.ravel()
                ),
                "deviation": _deviations(centred, remainders, self.count),
            }


def fit_whitening(
    embeddings: DataFrame, components: int = 32, scale: int = 64, max_width: int = 2048
) -> WhiteningModel:
    """Fit a whitening model to all valid vectors in the ``embedding`` column in one pass.

    Zero-variance directions cannot be scaled, so the number of components is capped at the covariance rank, which
    is zero for empty input or identical vectors. Memory use is quadratic in the width and independent of the row
    count, so vectors with more than ``max_width`` dimensions raise an error.
    """
    compute_moments = partial(_compute_moment_digits, scale=scale, max_width=max_width)
    digits = map_partitions(
        embeddings.select("embedding"),
        compute_moments,
        "row int, col int, place int, digit long",
    )
    totals = (
        digits.groupBy("row", "col", "place")
        .sum("digit")
        .toArrow()
        .to_pydict()
        .values()
    )
    cells = list(zip(*totals))
    moments = np.zeros(
        [1 + max((col for _, col, _, _ in cells), default=0)] * 2, object
    )
    for row, col, place, digit in cells:
        moments[col, row] = moments[row, col] = moments[row, col] + (
            digit << _DIGIT_BITS * place
        )

    count, sums = moments[0, 0], moments[0, 1:]
    scatter = count * moments[1:, 1:] - np.outer(sums, sums)
    map_fn = (
        map
        if len(sums) <= _NARROW_MAX_WIDTH
        else partial(_parallel_map, embeddings.sparkSession)
    )
    eigenvalues, eigenvectors = leading_eigenpairs(scatter, components, map_fn)
    variances, explained = (
        [float(value / divisor) for value in eigenvalues]
        for divisor in (count**2, scatter.trace())
    )
    return WhiteningModel(
        scale, count, sums, eigenvectors, np.array(variances), np.array(explained)
    )


def identity_error(whitened: DataFrame, width: int) -> float:
    """Return the maximum absolute difference between the ``whitened`` covariance and the identity, or 0 if empty."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        moments = np.zeros((width + 1, width + 1))
        for batch in batches:
            vectors = _prepend_ones(
                batch["whitened"].flatten().to_numpy().reshape(len(batch), width)
            )
            moments += vectors.T @ vectors
        yield {"cell": np.flatnonzero(moments), "total": moments[moments != 0]}

    partial_sums = map_partitions(
        whitened.select("whitened"), compute_moments, "cell long, total double"
    )
    moments = np.zeros((width + 1, width + 1))
    for cell, total in partial_sums.groupBy("cell").sum("total").collect():
        moments.flat[cell] = total
    if not moments[0, 0]:
        return 0.0
    moments /= moments[0, 0]
    return float(
        np.abs(
            moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) - np.eye(width)
        ).max(initial=0)
    )


def whitening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first 32 whitened components of each valid embedding, one per row, with fit diagnostics."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    model = fit_whitening(embeddings)
    whitened = model.apply(embeddings)
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("pos")]
        .alias("explained"),
        F.lit(identity_error(whitened, len(model.variances))).alias("identity_error"),
    )


def _quantize_batches(
    batches: Iterator[pa.RecordBatch], scale: int, width: int | None = None
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield valid rows in batches of at most ``_BATCH_ROWS``, each with its matrix of quantized vectors."""
    for rows in (
        batch.slice(start, _BATCH_ROWS)
        for batch in batches
        for start in range(0, len(batch), _BATCH_ROWS)
    ):
        vectors = rows["embedding"]
        lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        is_valid[
            np.searchsorted(
                np.cumsum(lengths), np.flatnonzero(~np.isfinite(values)), "right"
            )
        ] = False
        values = values[np.repeat(is_valid, lengths)]
        lengths = lengths[is_valid]
        quantized = np.zeros((len(lengths), lengths.max(initial=width or 0)), np.int64)
        clipped = values.clip(-_GRID_BOUND / scale, _GRID_BOUND / scale)
        quantized[np.arange(quantized.shape[1]) < lengths[:, None]] = np.floor(
            clipped * scale
        )
        yield rows.filter(is_valid), quantized[:, :width]


def _prepend_ones(vectors: np.ndarray) -> np.ndarray:
    """Prepend a column of ones so that the Gram matrix also contains the row count and column sums."""
    return np.hstack([np.ones((len(vectors), 1), vectors.dtype), vectors])


def _compute_moment_digits(
    batches: Iterator[pa.RecordBatch], scale: int, max_width: int
) -> Iterator[ColumnBatch]:
    """Compute a partition's exact moment matrix, split into digits that Spark can sum across tasks without overflow."""
    moments = np.zeros((0, 0), object)
    for _, quantized in _quantize_batches(batches, scale):
        if quantized.shape[1] > max_width:
            raise ValueError(
                f"a vector has {quantized.shape[1]} entries, but max_width is {max_width}"
            )
        smaller, moments = sorted(
            [moments, _exact_gram_matrix(_prepend_ones(quantized))], key=len
        )
        moments[: len(smaller), : len(smaller)] += smaller
    rows, cols = np.triu_indices(len(moments))
    for place, digits in enumerate(_signed_digits(moments[rows, cols], _DIGIT_BITS)):
        yield {
            "row": rows,
            "col": cols,
            "place": np.full(len(rows), place),
            "digit": digits.astype(np.int64),
        }


def _exact_gram_matrix(matrix: np.ndarray) -> np.ndarray:
    gram = np.zeros([matrix.shape[1]] * 2, object)
    limbs = [limb.astype(float) for limb in _signed_digits(matrix, _LIMB_BITS)]
    for (left_place, left_limb), (right_place, right_limb) in product(
        enumerate(limbs), repeat=2
    ):
        gram += (left_limb.T @ right_limb).astype(np.int64).astype(
            object
        ) << _LIMB_BITS * (left_place + right_place)
    return gram


def _signed_digits(values: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Yield the base ``2 ** bits`` digits of each integer, least significant first, preserving its sign."""
    signs = np.sign(values)
    magnitudes = np.abs(values)
    while magnitudes.any():
        yield signs * (magnitudes & (1 << bits) - 1)
        magnitudes = magnitudes >> bits


def _deviations(centred: np.ndarray, remainders: np.ndarray, count: int) -> pa.Array:
    # Unsigned arithmetic is exact modulo 2 ** 64; a float64 estimate detects overflow.
    exact = centred.view(np.uint64) * np.uint64(count) - remainders.view(np.uint64)
    estimate = centred * float(count) - remainders
    exact, estimate = (
        np.einsum("ij,ij->i", vectors, vectors) for vectors in (exact, estimate)
    )
    return pa.array(
        exact.view(np.int64),
        mask=(estimate > 1.5 * 2.0**63) | (exact.view(np.int64) < 0),
    )


def _parallel_map(spark: SparkSession, work: Callable, items: Sequence) -> list:
    return spark.sparkContext.parallelize(items, max(len(items), 1)).map(work).collect()
