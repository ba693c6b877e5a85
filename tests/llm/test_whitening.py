"""Test whitening against exact integer arithmetic and NumPy's eigensolver. All vectors are synthetic."""

import math
import os
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitboard.llm.exact_eigen import (
    characteristic_polynomial,
    find_largest_roots,
    leading_eigenpairs,
)
from pitboard.llm.whitening import fit_whitening, identity_error, whitening_report

SCHEMA = "vec_id long, embedding array<double>"
REPORT_SCHEMA = "vec_id:bigint,component:int,n:bigint,deviation:bigint,whitened:double,explained:double,identity_error:double"
# Includes zeros, a multiple of the first modulus, and a value that exceeds 64 bits.
ENTRIES = st.sampled_from([0, 0, 0, 1, -1, 7, 2**31 - 1, -(10**20)])


def _create_embeddings_df(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), SCHEMA).coalesce(3)


def _run_report(spark, folder, rows):
    extra_cols = (
        F.lit("extra").alias(name)
        for name in "whitened deviation pos col n row a.b".split()
    )
    spark.createDataFrame(rows, SCHEMA).coalesce(3).select(
        "*", *extra_cols
    ).write.parquet(f"{folder}/embeddings.parquet")
    report_df = whitening_report(spark, str(folder))
    assert report_df.schema.simpleString() == f"struct<{REPORT_SCHEMA}>"
    return report_df.collect()


def _assert_matches_brute_force(report, rows):
    valid_rows = [
        (id_, v)
        for id_, v in rows
        if v is not None and all(c is not None and math.isfinite(c) for c in v)
    ]
    n = len(valid_rows)
    width = max(len(vector) for _, vector in valid_rows)
    quantized = [
        [math.floor(64 * c) + 1_000_000 for c in [*v, *[0] * (width - len(v))]]
        for _, v in valid_rows
    ]
    scaled = n * np.array(quantized, object) - np.array(quantized, object).sum(axis=0)
    centred = (scaled / n).astype(float)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / n)
    rank = min(32, np.linalg.matrix_rank(centred))
    assert len(report) == n * rank and {row.n for row in report} == {n}
    assert max(row.identity_error for row in report) < 1e-12

    keys = [
        (str(id_), deviation)
        for (id_, _), deviation in zip(valid_rows, (scaled**2).sum(axis=1))
    ]
    for component in range(1, rank + 1):
        rows = [row for row in report if row.component == component]
        actual_keys, actual = zip(
            *sorted(((str(row.vec_id), row.deviation), row.whitened) for row in rows)
        )
        expected_keys, expected = zip(
            *sorted(
                zip(
                    keys,
                    centred
                    @ eigenvectors[:, -component]
                    / eigenvalues[-component] ** 0.5,
                )
            )
        )
        assert actual_keys == expected_keys
        np.testing.assert_allclose(
            actual, np.sign(np.dot(actual, expected)) * np.array(expected), atol=1e-9
        )
        assert rows[0].explained == pytest.approx(
            eigenvalues[-component] / eigenvalues.sum(), rel=1e-10
        )


def _compute_characteristic_polynomial(matrix):
    coefficients, power = [1], np.zeros_like(matrix)
    for step in range(1, len(matrix) + 1):
        power = matrix @ (
            power + coefficients[-1] * np.eye(len(matrix), dtype=int).astype(object)
        )
        coefficients.append(-power.trace() // step)
    return coefficients[::-1]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.lists(ENTRIES, min_size=6, max_size=6), min_size=1))
def test_characteristic_polynomial_is_exact_even_with_zero_pivots(vectors):
    matrix = np.array(vectors, object).T @ np.array(vectors, object)
    assert characteristic_polynomial(matrix) == _compute_characteristic_polynomial(
        matrix
    )


def test_resolves_roots_beyond_double_precision_and_counts_multiplicity():
    diagonal = [10**20 + 1, 10**20, 7, 7, 7, 4, 1, 0, 0]
    polynomial = characteristic_polynomial(np.diag(np.array(diagonal, object)))
    assert find_largest_roots(polynomial, 9) == [
        (10**20 + 1, 1),
        (10**20, 1),
        (7, 3),
        (4, 1),
        (1, 1),
    ]
    assert [root.value for root in find_largest_roots(polynomial, 3)] == [
        10**20 + 1,
        10**20,
        7,
    ]
    (golden_ratio_squared, _), _ = find_largest_roots([1, -3, 1], 2)
    assert abs((2 * golden_ratio_squared - 3) ** 2 - 5) < Fraction(1, 2**90)


def test_repeated_eigenvalue_yields_orthonormal_basis():
    matrix = (6 * np.eye(6, dtype=int) - 1).astype(object)
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, 32)
    assert eigenvalues == [6] * 5
    np.testing.assert_allclose(eigenvectors.T @ eigenvectors, np.eye(5), atol=1e-15)
    np.testing.assert_allclose(
        matrix.astype(float) @ eigenvectors, 6 * eigenvectors, atol=1e-14
    )


@pytest.mark.parametrize("gap_bits", [2, 12, 21, 22, 23, 40, 70])
def test_eigenvectors_have_full_precision_for_any_eigenvalue_gap(gap_bits):
    # A Householder reflection scaled to integer entries, so every column has norm 55.
    normal = np.array([1, 2, 3, 4, 5], object)
    basis = 55 * np.eye(5, dtype=int).astype(object) - 2 * np.outer(normal, normal)
    diagonal = np.array([3**50 + (3**50 >> gap_bits), 3**50, 3**48, 7, 0], object)
    eigenvalues, eigenvectors = leading_eigenpairs(
        basis @ np.diag(diagonal) @ basis.T, 32
    )
    assert [float(value) for value in eigenvalues] == [
        float(55**2 * value) for value in diagonal[:4]
    ]
    expected = basis[:, :4].astype(float) / 55
    np.testing.assert_allclose(
        eigenvectors,
        expected * np.sign((expected * eigenvectors).sum(axis=0)),
        rtol=0,
        atol=3e-16,
    )


def test_last_requested_eigenvector_is_accurate_when_next_eigenvalue_is_close():
    matrix = np.array([[2**70 + 9, 12], [12, 2**70 + 16]], object)
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, 1)
    assert eigenvalues == [2**70 + 25]
    np.testing.assert_allclose(eigenvectors[:, 0], [0.6, 0.8], rtol=0, atol=3e-16)


def test_distributes_prime_coefficient_root_and_eigenvector_stages():
    samples = np.random.default_rng(5).integers(-9, 9, size=(40, 12))
    task_counts = []

    def recording_map(func, items):
        task_counts.append(len(items))
        return reversed([func(item) for item in reversed(items)])

    eigenvalues, eigenvectors = leading_eigenpairs(
        (samples.T @ samples).astype(object), 5, recording_map
    )
    assert task_counts == [1, 1, 6, 5]
    np.testing.assert_allclose(
        samples.T @ samples @ eigenvectors,
        eigenvectors * np.array(eigenvalues, float),
        atol=1e-11,
    )


def test_whitening_matches_brute_force_on_sample_data(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    rows = (
        spark.read.parquet(f"{folder}/embeddings.parquet")
        .select("vec_id", "embedding")
        .collect()
    )
    _assert_matches_brute_force(whitening_report(spark, folder).collect(), rows)


def test_edge_case_rows_are_dropped_padded_or_counted_as_documented(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(30, 5)).tolist()))
    rows += [
        rows[0],
        rows[0],
        (None, [1.0, 2.0, 3.0, 4.0, -5.0]),
        (3, [0.5]),
        (40, []),
        (41, None),
        (None, None),
    ]
    rows += [
        (50 + index, [0.0] * 8 + [entry])
        for index, entry in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    _assert_matches_brute_force(_run_report(spark, tmp_path, rows), rows)


def test_component_count_is_limited_by_rank(spark, tmp_path):
    rows = [
        (id_, [a, b, a + b, 2.0])
        for id_, (a, b) in enumerate([(0.0, 1.0), (3.0, 1.0), (2.0, -4.0), (1.0, 1.5)])
    ]
    report = _run_report(spark, tmp_path, rows)
    assert {row.component for row in report} == {1, 2}
    _assert_matches_brute_force(report, rows)


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [])], [(1, [0.5, 1.0]), (2, [0.5, 1.0])]]
)
def test_zero_variance_input_returns_no_rows(spark, tmp_path, rows):
    assert _run_report(spark, tmp_path, rows) == []


def test_fit_is_bitwise_invariant_to_partitioning_and_offset(spark):
    vectors = np.round(np.random.default_rng(2).normal(size=(200, 8)) * 64) / 64
    baseline_fit = fit_whitening(
        _create_embeddings_df(spark, vectors.tolist()).coalesce(1)
    )
    shifted_fit = fit_whitening(
        _create_embeddings_df(spark, (vectors[::-1] + 2.0**40).tolist()).repartition(7)
    )
    assert (baseline_fit.components == shifted_fit.components).all() and (
        baseline_fit.variances == shifted_fit.variances
    ).all()


def test_stays_accurate_when_outlier_would_break_double_precision_covariance(spark):
    vectors = np.random.default_rng(3).normal(size=(100, 6))
    vectors[0] *= 1e10
    embeddings_df = _create_embeddings_df(spark, vectors.tolist())
    whitened_df = fit_whitening(embeddings_df).apply(embeddings_df)
    assert identity_error(whitened_df, 6) < 1e-4
    assert {row.deviation for row in whitened_df.collect()} == {None}


def test_entries_are_clamped_to_quantization_range(spark):
    assert fit_whitening(
        _create_embeddings_df(spark, [[1e300], [-1e300]])
    ).variances.tolist() == [2.0**122]


def test_high_dimensional_vectors_use_distributed_solver(spark):
    quantized = np.random.default_rng(4).integers(-9, 9, size=(150, 100))
    fit = fit_whitening(
        _create_embeddings_df(spark, (quantized / 64).tolist()), components=2
    )
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(quantized.T, bias=True))
    np.testing.assert_allclose(fit.variances, eigenvalues[:-3:-1], rtol=1e-12)
    np.testing.assert_allclose(
        np.abs(fit.components), np.abs(eigenvectors[:, :-3:-1]), atol=1e-11
    )


def test_vector_exceeding_max_width_raises_descriptive_error(spark):
    with pytest.raises(
        Exception, match="a vector has 5000 entries, but max_width is 2048"
    ):
        fit_whitening(_create_embeddings_df(spark, [[0.5] * 5000]))
