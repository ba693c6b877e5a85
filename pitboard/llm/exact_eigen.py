"""Compute the leading eigenpairs of an integer scatter matrix from its exact characteristic polynomial.

All arithmetic is exact until the roots are found, so rank and eigenvalue multiplicities are preserved,
and small eigenvalues are as accurate as large ones. The cost depends only on the matrix dimension.
Work is split into independent tasks by prime, coefficient or eigenvalue and dispatched through ``map_fn``.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from decimal import Decimal, localcontext
from fractions import Fraction
from functools import partial
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np

MapFunction = Callable[[Callable, Sequence], Iterable]

# The product of two residues fits in 64 bits, and every prime used is greater than 2 ** (_PRIME_BITS - 1).
_PRIME_BITS = 31
_CELLS_AT_ONCE = 1 << 17
_ROOT_BITS = 96
_GUARD_DIGITS = 50
_INVERSE_ITERATIONS = 3
# With an eigengap of at least this fraction of the trace, a double-precision solve loses less than half its bits.
_MIN_EIGENGAP = Fraction(1, 1 << 24)
_REFINEMENT_STEPS = 2


class Root(NamedTuple):
    value: Fraction
    multiplicity: int


def leading_eigenpairs(
    matrix: np.ndarray, count: int, map_fn: MapFunction = map
) -> tuple[list[Fraction], np.ndarray]:
    """Return the ``count`` largest positive eigenvalues in descending order, and their unit eigenvectors as columns.

    The matrix must hold Python integers and be symmetric positive semi-definite. Each vector's
    largest-magnitude entry is positive. A repeated eigenvalue gets a deterministic orthonormal basis.
    """
    # Find one extra root to compute the eigengap of the last requested eigenvalue.
    roots = find_largest_roots(
        characteristic_polynomial(matrix, map_fn), count + 1, map_fn
    )
    eigenvalues = [root.value for root in roots for _ in range(root.multiplicity)][
        :count
    ]
    gaps = [
        upper - lower
        for upper, lower in pairwise(
            [2 * matrix.trace(), *(root.value for root in roots), 0]
        )
    ]
    roots_with_gaps = [
        (root, min(adjacent_gaps))
        for root, adjacent_gaps in zip(roots, pairwise(gaps))
        if root.value in eigenvalues
    ]
    eigenvectors = np.hstack(
        [
            np.zeros((len(matrix), 0)),
            *map_fn(partial(_null_space, matrix), roots_with_gaps),
        ]
    )
    return eigenvalues, eigenvectors[:, :count]


def characteristic_polynomial(
    matrix: np.ndarray, map_fn: MapFunction = map
) -> list[int]:
    """Return the coefficients of det(x I - matrix), constant term first, for a positive semi-definite matrix."""
    if not (dim := len(matrix)):
        return [1]
    # The absolute coefficients sum to the product of (1 + eigenvalue), which is largest when all eigenvalues are equal.
    bits = dim * (2 + int(matrix.trace()) // dim).bit_length() + 1
    primes = list(islice(_generate_primes(), bits // (_PRIME_BITS - 1) + 1))
    batch_size = max(_CELLS_AT_ONCE // matrix.size, 1)
    prime_batches = [
        primes[start : start + batch_size]
        for start in range(0, len(primes), batch_size)
    ]
    residues = np.vstack(
        list(map_fn(partial(_modular_polynomials, matrix), prime_batches))
    )
    column_batches = np.array_split(
        residues, residues.size // _CELLS_AT_ONCE + 1, axis=1
    )
    return [
        coeff
        for batch in map_fn(partial(_solve_crt, primes), column_batches)
        for coeff in batch
    ]


def _solve_crt(primes: list[int], residues: np.ndarray) -> list[int]:
    """Reconstruct the smallest-magnitude integer for each column of residues with the Chinese remainder theorem."""
    solutions, modulus = np.zeros(residues.shape[1], object), 1
    for prime, residue in zip(primes, residues.astype(object)):
        solutions += (residue - solutions) * pow(modulus, -1, prime) % prime * modulus
        modulus *= prime
    return [value - modulus if 2 * value > modulus else value for value in solutions]


def _generate_primes() -> Iterator[int]:
    divisors = np.arange(3, int(2 ** (_PRIME_BITS / 2)) + 1, 2)
    return (
        candidate
        for candidate in range(2**_PRIME_BITS - 1, 2 ** (_PRIME_BITS - 1), -2)
        if (candidate % divisors).all()
    )


def _modular_polynomials(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """Compute the characteristic polynomial modulo each prime by the Hessenberg recurrence on leading minors."""
    moduli = np.array(primes)[:, None]
    dim = len(matrix)
    hessenberg = _reduce_to_hessenberg(
        np.stack([(matrix % prime).astype(np.int64) for prime in primes]), moduli
    )
    minors = np.zeros((len(primes), dim + 1, dim + 1), np.int64)
    minors[:, 0, 0] = 1
    subdiag_products = np.ones((len(primes), dim), np.int64)
    for size in range(1, dim + 1):
        last = size - 1
        subdiag_products[:, :last] = (
            subdiag_products[:, :last] * hessenberg[:, last, last - 1, None] % moduli
        )
        factors = subdiag_products[:, :size] * hessenberg[:, :size, last] % moduli
        minors[:, size, 1:] = minors[:, last, :-1]
        minors[:, size, :size] -= (
            factors[:, :, None] * minors[:, :size, :size] % moduli[:, None]
        ).sum(axis=1)
        minors[:, size] %= moduli
    return minors[:, dim]


def _reduce_to_hessenberg(matrices: np.ndarray, moduli: np.ndarray) -> np.ndarray:
    """Reduce each matrix in place to upper Hessenberg form by similarity transforms, modulo its own prime."""
    for row in range(1, matrices.shape[1] - 1):
        for matrix, pivot in zip(
            matrices, row + (matrices[:, row:, row - 1] != 0).argmax(axis=1)
        ):
            if pivot != row:
                matrix[[row, pivot]] = matrix[[pivot, row]]
                matrix[:, [row, pivot]] = matrix[:, [pivot, row]]
        # Invert the pivots with Fermat's little theorem. A zero pivot maps to zero, leaving its column unchanged.
        pivots = zip(matrices[:, row, row - 1].tolist(), moduli[:, 0].tolist())
        inverses = np.array([pow(pivot, prime - 2, prime) for pivot, prime in pivots])
        factors = matrices[:, row + 1 :, row - 1] * inverses[:, None] % moduli
        lower_rows = matrices[:, row + 1 :, row - 1 :]
        lower_rows[:] = (
            lower_rows - factors[:, :, None] * matrices[:, row, None, row - 1 :]
        ) % moduli[:, None]
        column_update = (
            matrices[:, :, row + 1 :] * factors[:, None] % moduli[:, None]
        ).sum(axis=2)
        matrices[:, :, row] = (matrices[:, :, row] + column_update) % moduli
    return matrices


def find_largest_roots(
    polynomial: Sequence[int], count: int, map_fn: MapFunction = map
) -> list[Root]:
    """Return the ``count`` largest positive roots, counted with multiplicity.

    The polynomial must be monic with only real, non-negative roots. Descartes' rule of signs is then exact,
    so bisection isolates the roots. Roots that still share an interval of relative width 2 ** -96 are
    treated as one repeated root.
    """
    polynomial = list(
        polynomial[next(power for power, coeff in enumerate(polynomial) if coeff) :]
    )
    ranks = range(1, min(count, len(polynomial) - 1) + 1)
    return list(
        dict.fromkeys(map_fn(partial(_find_kth_largest_root, polynomial), ranks))
    )


def _find_kth_largest_root(polynomial: Sequence[int], rank: int) -> Root:
    """Find the ``rank``-th largest root by bisection. All ranks of a repeated root give an identical result."""
    # Track the interval (low / 2 ** shift, high / 2 ** shift] and the number of roots above each endpoint.
    low = 0
    high = 1 << abs(polynomial[-2]).bit_length()
    shift = 0
    roots_above_low = len(polynomial) - 1
    roots_above_high = 0
    while (high - low) << _ROOT_BITS > low:
        if high - low == 1:
            low, high, shift = 2 * low, 2 * high, shift + 1
        mid = (low + high) // 2
        taylor_coeffs = _taylor_coefficients(polynomial, mid, shift)
        if roots_above_low - roots_above_high > 1:
            roots_above_mid = sum(
                sign != next_sign
                for sign, next_sign in pairwise(
                    value > 0 for value in taylor_coeffs if value
                )
            )
        else:
            # Once the root is isolated, the sign suffices: it is negative when an odd number of roots lie above.
            value = next(taylor_coeffs)
            roots_above_mid = (
                roots_above_low
                if value and (value < 0) == roots_above_low % 2
                else roots_above_high
            )
        if roots_above_mid >= rank:
            low, roots_above_low = mid, roots_above_mid
        else:
            high, roots_above_high = mid, roots_above_mid
    return Root(Fraction(high, 1 << shift), roots_above_low - roots_above_high)


def _taylor_coefficients(
    polynomial: Sequence[int], point: int, shift: int
) -> Iterator[int]:
    """Yield positive multiples of the Taylor coefficients at point / 2 ** shift, constant term first."""
    coeffs = [coeff << shift * i for i, coeff in enumerate(reversed(polynomial))]
    while coeffs:
        for i in range(1, len(coeffs)):
            coeffs[i] += coeffs[i - 1] * point
        yield coeffs.pop()


def _null_space(matrix: np.ndarray, spaced_root: tuple[Root, Fraction]) -> np.ndarray:
    """Compute an orthonormal basis for the null space of (matrix - root I) by inverse iteration.

    The gap to the nearest other eigenvalue determines how much precision the solves need.
    """
    root, gap = spaced_root
    if root.multiplicity == 1 and gap >= _MIN_EIGENGAP * matrix.trace():
        return _null_vector_in_doubles(matrix, root.value, gap)[:, None]
    return _null_space_in_decimals(matrix, root)


def _null_vector_in_doubles(
    matrix: np.ndarray, eigenvalue: Fraction, gap: Fraction
) -> np.ndarray:
    """Compute an eigenvector in float64, recovering lost precision by iterative refinement with integer residuals."""
    dim = len(matrix)
    scale = eigenvalue.denominator * matrix.trace()
    exact_shifted = matrix * eigenvalue.denominator
    exact_shifted[np.diag_indices(dim)] -= eigenvalue.numerator
    shifted = (exact_shifted / scale).astype(float)
    # Offset the shift slightly from the eigenvalue to keep the system nonsingular; each solve still gains 16 bits.
    perturbed = shifted - float(gap / matrix.trace()) * 2.0**-16 * np.eye(dim)
    vector = np.random.default_rng(0).standard_normal(dim)
    for _ in range(_INVERSE_ITERATIONS):
        vector = np.linalg.solve(perturbed, vector)
        vector /= np.linalg.norm(vector)
    for _ in range(_REFINEMENT_STEPS):
        residual = exact_shifted @ np.array(
            [int(entry) for entry in np.ldexp(vector, _ROOT_BITS)], object
        )
        vector -= np.linalg.solve(
            shifted + np.outer(vector, vector),
            (residual / (scale << _ROOT_BITS)).astype(float),
        )
    return vector / np.copysign(np.linalg.norm(vector), max(vector, key=abs))


def _null_space_in_decimals(matrix: np.ndarray, root: Root) -> np.ndarray:
    dim = len(matrix)
    to_decimals = np.vectorize(Decimal, [object])
    with localcontext() as context:
        context.prec = (
            _GUARD_DIGITS + int(matrix.trace() / root.value).bit_length() // 3
        )
        eigenvalue = Decimal(root.value.numerator) / root.value.denominator
        shifted = to_decimals(matrix)
        shifted[np.diag_indices(dim)] -= eigenvalue
        solve = _build_linear_solver(
            shifted, least_pivot=eigenvalue.scaleb(-_GUARD_DIGITS)
        )
        basis = []
        for vector in to_decimals(
            np.random.default_rng(0).standard_normal((root.multiplicity, dim))
        ):
            for _ in range(_INVERSE_ITERATIONS):
                vector = solve(vector)
                for basis_vector in basis:
                    vector -= basis_vector * (basis_vector @ vector)
                vector /= (vector @ vector).sqrt().copy_sign(max(vector, key=abs))
            basis.append(vector)
    return np.array(basis, float).T


def _build_linear_solver(
    matrix: np.ndarray, least_pivot: Decimal
) -> Callable[[np.ndarray], np.ndarray]:
    """LU-factor a nearly singular matrix in place and return a function that solves linear systems with it."""
    dim = len(matrix)
    permutation = np.arange(dim)
    for k in range(dim):
        swap = [k, k + int(np.abs(matrix[k:, k]).argmax())]
        matrix[swap], permutation[swap] = matrix[swap[::-1]], permutation[swap[::-1]]
        matrix[k, k] = matrix[k, k] or least_pivot
        matrix[k + 1 :, k] /= matrix[k, k]
        matrix[k + 1 :, k + 1 :] -= np.outer(matrix[k + 1 :, k], matrix[k, k + 1 :])

    def solve(rhs: np.ndarray) -> np.ndarray:
        vector = rhs[permutation]
        for row in range(dim):
            vector[row + 1 :] -= matrix[row + 1 :, row] * vector[row]
        for row in reversed(range(dim)):
            vector[row] /= matrix[row, row]
            vector[:row] -= matrix[:row, row] * vector[row]
        return vector

    return solve
