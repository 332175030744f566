import numpy as np
import pytest

from datalathe.models.kmeans import fit_kmeans
from datalathe.plans.countries import scoring, segments, sql
from tests import brute_force
from tests.compare import run_sql
from tests.helpers import read_input

INDICATORS = list(scoring.INDICATORS)


@pytest.fixture(scope="module")
def data_dir(data_dir):
    """Use a larger scale factor: sf0.001 has only seven countries per fold, too few for meaningful scores."""
    return data_dir.replace("sf0.001", "sf0.01")


@pytest.fixture(scope="module")
def countries(data_dir):
    tiers = run_sql(sql.PRIORITY_TIERS, data_dir).to_pandas()
    return (
        read_input(data_dir, "country_indicators")
        .drop_duplicates()
        .merge(tiers)
        .set_index("country")
        .sort_index()
    )


@pytest.fixture(scope="module")
def complete(countries):
    return countries.dropna(subset=INDICATORS)


@pytest.fixture(scope="module")
def points(complete):
    return brute_force.standardize(complete[INDICATORS].to_numpy(float))


def index_by_country(df):
    return df.toPandas().set_index("country").sort_index()


def test_pca_matches_svd(spark, data_dir, points):
    components = np.linalg.svd(points, full_matrices=False)[2][:2]
    signs = np.sign(components[[0, 1], np.abs(components).argmax(axis=1)])
    actual = index_by_country(scoring.country_pca(spark, data_dir))
    np.testing.assert_allclose(actual, points @ components.T * signs, atol=1e-9)


def test_segments_are_near_reference_kmeans_cost_and_match_profiles(
    spark, data_dir, complete, points
):
    actual = index_by_country(segments.country_kmeans_segments(spark, data_dir))
    distances = brute_force.distances(
        points, np.stack([points[actual.cluster == k].mean(axis=0) for k in range(4)])
    )
    assert (
        list(actual.cluster.unique()) == [0, 1, 2, 3]
        and (distances.argmin(axis=1) == actual.cluster).mean() >= 0.99
    )
    np.testing.assert_allclose(
        actual.distance, distances[np.arange(len(points)), actual.cluster], atol=1e-9
    )
    assert np.square(actual.distance).sum() <= 1.02 * brute_force.kmeans_cost(
        points, 4, 30
    )

    profiles = (
        segments.country_segment_profiles(spark, data_dir)
        .toPandas()
        .sort_values("place")
    )
    means = (
        complete.groupby(actual.cluster)[[*INDICATORS, "priority_score"]]
        .mean()
        .loc[profiles.cluster]
    )
    np.testing.assert_allclose(
        profiles[[*INDICATORS, "mean_score"]], means, atol=0.0051, rtol=0
    )
    assert profiles.mean_score.is_monotonic_decreasing and set(
        profiles.total_countries
    ) == {len(points)}
    assert list(profiles.segment_name.str.split().str[0]) == [
        "High-Need",
        "Developing",
        "Developing",
        "Prosperous",
    ]


def test_kmeans_cost_is_near_reference_for_every_k(spark, data_dir, points):
    actual = segments.country_choose_k(spark, data_dir).collect()
    assert [row.k for row in actual] == list(range(2, 9))
    assert [row for row in actual if row.chosen] == [
        max(actual, key=lambda row: row.silhouette)
    ]
    points_df = scoring.standardized_points(scoring.read_countries(spark, data_dir))
    centroids = fit_kmeans(points_df, range(2, 9), 20)
    distances = brute_force.distances(points, points)
    for row in actual:
        labels = brute_force.distances(points, centroids[row.k]).argmin(axis=1)
        assert row.silhouette == pytest.approx(
            brute_force.silhouette_scores(distances, labels).mean(), abs=0.02
        )
        assert (
            sum(row.sizes) == row.n_countries == len(points) and len(row.sizes) == row.k
        )
        assert row.cost <= 1.05 * brute_force.kmeans_cost(points, row.k, 20)
