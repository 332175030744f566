import numpy as np
import pytest

from datalathe.plans.embeddings import jobs, sql
from tests.compare import run_sql
from tests.helpers import NAN, to_matrix, write_input

INVALID_EMBEDDINGS = [
    (-1, None),
    (-2, [1.0] * 63),
    (-3, [NAN] * 64),
    (-4, [None] + [1.0] * 63),
]


@pytest.fixture
def vectors(tmp_path):
    points = (
        (np.random.default_rng(0).normal(size=(90, 64)) + 0.5)
        .astype(np.float32)
        .astype(float)
    )
    points[1] = points[0]
    return points, write_input(
        tmp_path, "embeddings", [*enumerate(points.tolist()), *INVALID_EMBEDDINGS]
    )


def test_eigenvectors_diagonalise_covariance_matrix(spark, vectors):
    points, input_dir = vectors
    spectrum = (
        jobs.embedding_covariance_spectrum(spark, input_dir)
        .toPandas()
        .sort_values("component")
    )
    eigvecs = to_matrix(spectrum.eigenvector)
    np.testing.assert_allclose(
        eigvecs @ np.cov(points.T) @ eigvecs.T, np.diag(spectrum.eigenvalue), atol=1e-12
    )
    np.testing.assert_allclose(eigvecs @ eigvecs.T, np.eye(64), atol=1e-12)
    assert (
        spectrum.eigenvalue.is_monotonic_decreasing
        and spectrum.explained_share.sum() == pytest.approx(1)
    )
    assert (eigvecs.max(axis=1) >= -eigvecs.min(axis=1)).all()


def test_low_rank_approximation_matches_truncated_svd(spark, vectors):
    points, input_dir = vectors
    u, singular_values, vt = np.linalg.svd(points)
    expected = singular_values[0] * np.outer(u[:, 0], vt[0])
    actual = jobs.embedding_low_rank(spark, input_dir).toPandas().sort_values("vec_id")
    np.testing.assert_allclose(to_matrix(actual.approximation), expected, atol=1e-12)
    np.testing.assert_allclose(actual.error, np.linalg.norm(points - expected, axis=1))
    np.testing.assert_allclose(actual.singular_value, singular_values[0])


def test_returns_no_rows_when_all_embeddings_are_invalid(spark, tmp_path):
    input_dir = write_input(tmp_path, "embeddings", INVALID_EMBEDDINGS)
    for job in (
        jobs.embedding_covariance_spectrum,
        jobs.embedding_low_rank,
        jobs.vector_nearest_approx,
    ):
        assert job(spark, input_dir).count() == 0


def test_approximate_nearest_neighbours_have_high_recall(spark, data_dir):
    exact = run_sql(sql.NEAREST_EXACT, data_dir).to_pandas()
    approximate = jobs.vector_nearest_approx(spark, data_dir).toPandas()
    second_nearest_distance = (
        exact.groupby("vec_id").distance.max()[approximate.vec_id].to_numpy()
    )
    assert (
        len(approximate) == len(exact)
        and np.mean(approximate.distance <= second_nearest_distance + 1e-9) >= 0.85
    )
