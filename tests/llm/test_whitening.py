from fractions import Fraction

import numpy as np
import pytest

from datalathe.llm.eigen import (
    ROOT_BITS,
    characteristic_polynomial,
    largest_roots,
    characteristic_polynomial_mod,
)
from datalathe.llm.jobs import whitening_report
from datalathe.llm.whitening import fit_whitening, identity_error, quantize, whiten
from tests.helpers import INF, NAN, rows, values

VECTORS_SCHEMA = "vec_id long, vector array<bigint>"


def table(frame, points):
    return frame(VECTORS_SCHEMA, list(enumerate(np.asarray(points).tolist())))


def reference_characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Compute exact integer coefficients using the Faddeev-LeVerrier recurrence."""
    identity = np.eye(len(matrix), dtype=int).astype(object)
    coefficients, power = [1], identity * 0
    for step in range(1, len(matrix) + 1):
        power = matrix @ (power + identity * coefficients[-1])
        coefficients.append(-power.trace() // step)
    return coefficients


@pytest.mark.parametrize("size", [1, 2, 9])
def test_characteristic_polynomial_is_exact_beyond_int64_range(spark, size):
    points = (
        np.random.default_rng(size)
        .integers(-(10**17), 10**17, (12, size))
        .astype(object)
    )
    assert characteristic_polynomial(
        spark, points.T @ points
    ) == reference_characteristic_polynomial(points.T @ points)


def test_characteristic_polynomial_mod_handles_zero_pivots():
    rng = np.random.default_rng(0)
    for _ in range(200):
        matrix = (rng.integers(0, 5, (6, 6)) * (rng.random((6, 6)) < 0.35)).astype(
            object
        )
        assert characteristic_polynomial_mod(matrix, 5).tolist() == [
            value % 5 for value in reference_characteristic_polynomial(matrix)
        ]


def test_roots_preserve_multiplicity_and_exceed_double_precision():
    expected = [10**20 + 1, 10**20, 7, 7, 7, 4, 1]
    roots = largest_roots(
        reference_characteristic_polynomial(
            np.diag(np.array([*expected, 0, 0], object))
        ),
        99,
    )
    assert len(roots) == 7
    assert all(
        abs(root / exact - 1) <= Fraction(1, 2**ROOT_BITS)
        for root, exact in zip(roots, expected, strict=True)
    )


def test_report_matches_numpy_eigendecomposition(frame, any_size):
    rng = np.random.default_rng(0)
    points = rng.integers(-9, 9, (300, 7)) @ rng.integers(-3, 4, (7, 7))
    report = whitening_report(table(frame, points + 10**15), 4).toPandas()
    variances, eigenvectors = (
        array[..., :2:-1] for array in np.linalg.eigh(np.cov(points.T, bias=True))
    )
    eigenvectors *= np.sign(eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(4)])
    pivoted = report.pivot(index="vec_id", columns="component")
    np.testing.assert_allclose(
        pivoted.whitened,
        (points - points.mean(axis=0)) @ eigenvectors / variances**0.5,
        atol=1e-11,
    )
    np.testing.assert_allclose(
        pivoted.explained.loc[0], variances / points.var(axis=0).sum(), rtol=1e-12
    )
    assert list(pivoted.deviation[1]) == list(
        np.square(300 * points - points.sum(axis=0)).sum(axis=1)
    )
    assert set(report.n) == {300} and report.identity_error.max() < 1e-13


def test_fit_is_bitwise_identical_across_partition_counts(frame):
    vectors = table(frame, np.random.default_rng(0).integers(-(2**61), 2**61, (50, 3)))
    model, multi_partition_model = (
        fit_whitening(vectors.repartition(n_partitions), 3) for n_partitions in (1, 7)
    )
    assert (
        model.sums == multi_partition_model.sums
        and model.directions.tolist() == multi_partition_model.directions.tolist()
    )
    assert (
        values(whiten(vectors, model), "deviation") == [None] * 50
        and identity_error(whiten(vectors, model)) < 1e-13
    )


def test_fit_handles_repeated_eigenvalues_and_drops_zero_variance_components(frame):
    corners = [
        [a + b, a - b, c, c, 5] for a in (-1, 1) for b in (-1, 1) for c in (-1, 1)
    ]
    vectors = table(frame, corners * 3)
    model = fit_whitening(vectors, 32)
    assert (
        model.variances.tolist() == [2, 2, 2]
        and identity_error(whiten(vectors, model)) < 1e-14
    )


def test_whitening_is_stable_for_ill_conditioned_covariance(frame):
    rng = np.random.default_rng(0)
    vectors = table(
        frame, rng.integers(-9, 9, (200, 6)) + rng.integers(-(10**7), 10**7, (200, 1))
    )
    model = fit_whitening(vectors, 6)
    assert (
        model.variances[0] > 1e12 * model.variances[1]
        and identity_error(whiten(vectors, model)) < 1e-8
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(frame):
    vectors = [
        [0.5, -0.01],
        None,
        [],
        [1.0, None],
        [NAN, 1.0],
        [-INF, 1.0],
        [1e30, 1.0],
    ]
    assert values(frame("x array<float>", vectors), quantize("x", 64, 100)) == [
        [132, 99],
        *[None] * 6,
    ]


def test_handles_edge_case_rows_column_collisions_and_empty_input(cluttered):
    edge_case_rows = [
        (1, None),
        (2, []),
        (3, [1, None]),
        (4, [7]),
        (None, [0, 0]),
        (None, [0, 0]),
        (5, [2, 0]),
        (5, [2, 0]),
    ]
    report = whitening_report(
        cluttered(VECTORS_SCHEMA, edge_case_rows).selectExpr(
            "*", "1 as whitened", "2 as length"
        )
    )
    assert (
        rows(report)
        == [(None, 1, 4, 16, -1.0, 1.0, 0.0)] * 2 + [(5, 1, 4, 16, 1.0, 1.0, 0.0)] * 2
    )
    for degenerate_rows in ([], edge_case_rows[:3], edge_case_rows[-2:]):
        assert (
            whitening_report(cluttered(VECTORS_SCHEMA, degenerate_rows)).collect() == []
        )
