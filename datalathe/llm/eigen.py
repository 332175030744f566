"""Eigenpairs of a positive semi-definite integer matrix, computed from its exact characteristic polynomial.

Matrices are NumPy arrays of Python integers, and polynomials are lists of integers with the leading coefficient first.
The polynomial is computed without rounding, so the rank and the multiplicity of every eigenvalue are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from datalathe.operators.batches import from_matrix, map_batches
from datalathe.runtime import create_local_df

ROOT_BITS = 80
# The product of two residues must fit in a signed 64-bit integer.
_PRIME_BITS = 31
_VECTOR_BITS = 62
_MAX_STEPS, _SETTLED = 50, 2.0**-50
_SHIFT_PERTURBATION = 2.0**-48


def large_primes(count: int) -> list[int]:
    """Return the ``count`` largest primes below ``2 ** _PRIME_BITS``, where about one number in 22 is prime."""
    limit = 2**_PRIME_BITS
    start = limit - 32 * count - 1000
    is_prime = np.ones(limit - start, bool)
    for divisor in range(2, math.isqrt(limit) + 1):
        is_prime[-start % divisor :: divisor] = False
    return (start + np.flatnonzero(is_prime)[-count:]).tolist()


def _reduce_to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Return an upper Hessenberg matrix that is similar to ``matrix`` modulo ``prime``."""
    hessenberg = (matrix % prime).astype(np.int64)
    for row in range(1, len(hessenberg) - 1):
        pivots = row + np.flatnonzero(hessenberg[row:, row - 1])
        if len(pivots):
            swap_indices = [row, pivots[0]]
            hessenberg[swap_indices] = hessenberg[swap_indices[::-1]]
            hessenberg[:, swap_indices] = hessenberg[:, swap_indices[::-1]]
            factors = (
                hessenberg[row + 1 :, row - 1]
                * pow(int(hessenberg[row, row - 1]), -1, prime)
                % prime
            )
            hessenberg[row + 1 :] = (
                hessenberg[row + 1 :] - np.outer(factors, hessenberg[row])
            ) % prime
            hessenberg[:, row] = (
                hessenberg[:, row]
                + (hessenberg[:, row + 1 :] * factors % prime).sum(axis=1)
            ) % prime
    return hessenberg


def characteristic_polynomial_mod(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Compute the characteristic polynomial modulo ``prime`` by recurrence over the Hessenberg form's leading blocks."""
    hessenberg = _reduce_to_hessenberg(matrix, prime)
    block_polys = np.zeros((len(hessenberg) + 1, len(hessenberg) + 1), np.int64)
    subdiagonal_products = np.zeros(0, np.int64)
    block_polys[0, -1] = 1
    for k in range(len(hessenberg)):
        subdiagonal_products = np.append(
            subdiagonal_products * hessenberg[k, k - 1] % prime, 1
        )
        cofactors = hessenberg[: k + 1, k] * subdiagonal_products % prime
        expansion = (cofactors[:, None] * block_polys[: k + 1] % prime).sum(axis=0)
        block_polys[k + 1] = (np.roll(block_polys[k], -1) - expansion) % prime
    return block_polys[-1]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Compute the exact polynomial by combining per-prime results from Spark tasks with the Chinese remainder theorem."""
    # The absolute values of the coefficients sum to det(I + A), which Hadamard's inequality bounds by its diagonal product.
    bound = 2 * math.prod(1 + entry for entry in matrix.diagonal())
    primes_df = create_local_df(
        spark,
        zip(large_primes(bound.bit_length() // (_PRIME_BITS - 1) + 1)),
        "prime bigint",
    )

    def compute_residues(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            from_matrix(
                np.stack(
                    [
                        characteristic_polynomial_mod(matrix, prime)
                        for prime in batch["prime"].to_pylist()
                    ]
                )
            )
        ]

    coefficients, modulus = np.zeros(len(matrix) + 1, object), 1
    for prime, residues in map_batches(
        primes_df, compute_residues, "residues array<bigint>", keep=["prime"]
    ).collect():
        coefficients += modulus * (
            (np.array(residues, object) - coefficients)
            * pow(modulus, -1, prime)
            % prime
        )
        modulus *= prime
    return [value - modulus if 2 * value > modulus else value for value in coefficients]


def _taylor_coefficients(polynomial: Sequence[int], point: Fraction) -> Iterator[int]:
    """Yield positive multiples of the value and each derivative at a point whose denominator is a power of two."""
    numerator = point.numerator
    shift = point.denominator.bit_length() - 1
    quotient = [coefficient << shift * i for i, coefficient in enumerate(polynomial)]
    while quotient:
        *quotient, remainder = accumulate(
            quotient, lambda acc, coefficient: acc * numerator + coefficient
        )
        yield remainder


def _count_roots_above(
    polynomial: Sequence[int], point: Fraction, min_count: int, max_count: int
) -> int:
    """Count the roots above ``point`` using Descartes' rule of signs, which is exact because all roots are real.

    If the bounds differ by one, only the sign of the polynomial at ``point`` is needed.
    """
    coefficients = _taylor_coefficients(polynomial, point)
    if max_count == min_count + 1:
        return max_count if next(coefficients) * (-1) ** max_count > 0 else min_count
    return sum(
        a != b for a, b in pairwise(value > 0 for value in coefficients if value)
    )


def largest_roots(polynomial: Sequence[int], count: int) -> list[Fraction]:
    """Return up to ``count`` positive roots in descending order, with multiplicity, accurate to ``ROOT_BITS`` bits."""
    roots: list[Fraction] = []
    rank = max(i for i, coefficient in enumerate(polynomial) if coefficient)
    # Each entry is a half-open interval (low, high], with the number of roots above each endpoint.
    intervals = [(Fraction(0), rank, Fraction(2 ** polynomial[1].bit_length()), 0)]
    while intervals and len(roots) < count:
        low, n_above_low, high, n_above_high = intervals.pop()
        if n_above_low == n_above_high or (high - low) * 2**ROOT_BITS <= low:
            roots += [high] * (n_above_low - n_above_high)
        else:
            mid = (low + high) / 2
            n_above_mid = _count_roots_above(polynomial, mid, n_above_high, n_above_low)
            intervals += [
                (low, n_above_low, mid, n_above_mid),
                (mid, n_above_mid, high, n_above_high),
            ]
    return roots[:count]


def compute_eigenvectors(matrix: np.ndarray, roots: Sequence[Fraction]) -> np.ndarray:
    """Return orthonormal eigenvectors as rows, one per root, each with its largest-magnitude entry positive.

    Inverse iteration is formulated as a correction by the exact residual (Neumaier, 1985), so rounding the matrix
    slows convergence but does not limit accuracy. A repeated root gets a basis of the null space of
    ``matrix - root * I``.
    """
    float_matrix = matrix.astype(float)
    eigenvectors = np.zeros((0, len(matrix)))
    rng = np.random.default_rng(0)
    for root in roots:
        shifted = float_matrix - np.diag(
            float(root) + _SHIFT_PERTURBATION * (float_matrix.diagonal() + float(root))
        )
        vector = rng.uniform(-1, 1, len(matrix))
        for _ in range(_MAX_STEPS):
            prev_vector = vector
            int_vector = np.ldexp(vector, _VECTOR_BITS).astype(np.int64).astype(object)
            residual = (
                matrix @ int_vector * root.denominator - int_vector * root.numerator
            ) / root.denominator
            vector = int_vector.astype(float) - np.linalg.solve(
                shifted, residual.astype(float)
            )
            vector -= eigenvectors @ vector @ eigenvectors
            vector /= np.linalg.norm(vector)
            if np.abs(vector - prev_vector).max() <= _SETTLED:
                break
        eigenvectors = np.vstack(
            [eigenvectors, vector * np.sign(vector[np.abs(vector).argmax()])]
        )
    return eigenvectors
