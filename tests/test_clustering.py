import numpy as np
import pytest

from datalathe.models import silhouette
from datalathe.models.dbscan import dbscan, dbscan_grid, build_param_grid
from datalathe.models.kmeans import kmeans
from datalathe.models.segmentation import Segment, SegmentNames, choose_k, name_segments
from tests import brute_force
from tests.helpers import rows, values


def table(frame, points):
    return frame(
        "id long, vector array<double>",
        list(enumerate(np.asarray(points, float).tolist())),
    )


def make_blobs(sizes, seed=0):
    rng = np.random.default_rng(seed)
    return np.vstack(
        [rng.normal(12 * index, 1, (size, 3)) for index, size in enumerate(sizes)]
    )


def lattice():
    """Generate grid points where many distances equal a radius exactly and a third of the points are duplicates."""
    points = np.random.default_rng(0).integers(0, 30, (420, 2)).astype(float)
    points[::3] = 15
    return points


def clumps():
    """Generate tight clusters of near-duplicates whose nearest neighbours do not reveal adjacent clusters."""
    rng = np.random.default_rng(0)
    centres = np.repeat(rng.uniform(0, 13, (90, 2)), rng.integers(1, 9, 90), axis=0)
    return centres + rng.normal(0, 0.01, centres.shape)


@pytest.mark.parametrize("layout", [lattice, clumps])
def test_dbscan_grid_matches_reference_for_each_setting(frame, any_size, layout):
    points = layout()
    radii = [1.0, 1.5, 2.0]
    min_samples_values = [3, 5]
    result = (
        dbscan_grid(table(frame, points), "id", radii, min_samples_values)
        .toPandas()
        .sort_values("id")
    )
    distances = brute_force.distances(points, points)
    for index, params in enumerate(build_param_grid(radii, min_samples_values)):
        labels, point_types = brute_force.reference_dbscan(distances, *params)
        assert list(result.cluster[result.setting == index]) == list(labels)
        assert list(result.point_type[result.setting == index]) == list(point_types)


def test_clusters_in_separate_cells_merge_when_within_radius(frame):
    points = [[x + step / 1000, 0.5] for x in (1.0, 2.2) for step in range(4)]
    result = dbscan_grid(table(frame, points), "id", [1.0, 1.5], [3]).orderBy(
        "setting", "id"
    )
    assert values(result, "cluster") == [0] * 4 + [1] * 4 + [0] * 8


def test_border_point_does_not_merge_clusters(frame):
    points = [[x] for x in (2.0, 2.1, 2.2, 2.3, 1.0, 0.0, -0.1, -0.2, -0.3, 9.0)]
    result = rows(dbscan(table(frame, points), "id", 1.0, 4).drop("vector"))
    assert [cluster for _, cluster, _ in result] == [0, 0, 0, 0, 0, 1, 1, 1, 1, -1]
    assert result[4][2] == "border"


@pytest.mark.parametrize(
    ("points", "expected"),
    [([], []), ([[0.0], [5.0]], [-1, -1]), ([[1.0]] * 3, [0, 0, 0])],
)
def test_dbscan_handles_empty_and_tiny_inputs(frame, points, expected):
    assert values(dbscan(table(frame, points), "id", 1.0, 3), "cluster") == expected


def make_clustered_df(frame, points, *clusterings):
    records = [
        (run, n, int(label), points[n].tolist())
        for (run, n), label in np.ndenumerate(clusterings)
    ]
    return frame("run int, id long, cluster int, vector array<double>", records)


def test_silhouettes_of_small_clusters_are_exact(frame, monkeypatch):
    monkeypatch.setattr(silhouette, "TILE_POINTS", 40)
    points = make_blobs([50, 51])
    labels = np.arange(101) // 10
    result = (
        silhouette.silhouette_values(
            make_clustered_df(frame, points, labels, np.zeros(101))
        )
        .toPandas()
        .sort_values("id")
    )
    expected = brute_force.silhouette_scores(
        brute_force.distances(points, points), labels
    )
    np.testing.assert_allclose(result.silhouette[result.run == 0], expected, atol=1e-9)
    assert result.silhouette[result.run == 1].isna().all()


def test_sampled_silhouette_is_robust_to_extreme_outlier(frame):
    points = make_blobs([1500, 1500])
    labels = np.repeat([0, 1], 1500)
    points[0] = 5000
    expected = brute_force.silhouette_scores(
        brute_force.distances(points, points), labels
    ).mean()
    result = silhouette.silhouette(
        make_clustered_df(frame, points, labels), tolerance=0.06
    ).first()
    assert result.silhouette == pytest.approx(expected, abs=0.01)


def test_silhouette_avoids_all_pairs_comparison_for_many_small_clusters(frame):
    rng = np.random.default_rng(0)
    labels = np.arange(6000) // 3
    points = rng.uniform(0, 100, (2000, 2))[labels] + rng.normal(0, 0.5, (6000, 2))
    distance_chunks = (
        brute_force.distances(chunk, points) for chunk in np.split(points, 12)
    )
    mean_distances = np.vstack(
        [chunk.reshape(-1, 2000, 3).mean(axis=2) for chunk in distance_chunks]
    )
    intra_cluster = mean_distances[np.arange(6000), labels] * 1.5
    mean_distances[np.arange(6000), labels] = np.inf
    expected = np.mean(
        (mean_distances.min(axis=1) - intra_cluster)
        / np.maximum(mean_distances.min(axis=1), intra_cluster)
    )
    result = silhouette.silhouette_values(
        make_clustered_df(frame, points, labels), tolerance=0.04
    ).toPandas()
    assert len(result) < 3000 and set(result.group_rows) == {6000}
    assert result.silhouette.mean() == pytest.approx(expected, abs=0.02)


def test_kmeans_finds_small_distant_cluster_outside_sample(frame):
    points = np.vstack([make_blobs([3000, 3000]), [[900, 900, 900]] * 2])
    result = (
        kmeans(table(frame, points), "id", 3, restarts=3).toPandas().sort_values("id")
    )
    assert list(result.cluster) == [0] * 3000 + [1] * 3000 + [2] * 2
    first_cluster = points[:3000]
    np.testing.assert_allclose(
        result.distance[:3000],
        np.linalg.norm(first_cluster - first_cluster.mean(axis=0), axis=1),
    )


def test_k_is_capped_by_distinct_point_count(frame):
    points = table(frame, [[0.0], [0.0], [1.0], [9.0]])
    assert rows(kmeans(points, "id", 4)) == [
        (0, 0, 0.0),
        (1, 0, 0.0),
        (2, 1, 0.0),
        (3, 2, 0.0),
    ]
    assert rows(choose_k(points, "id", range(2, 9)).select("k", "sizes", "chosen")) == [
        (2, [3, 1], True)
    ]
    assert (
        kmeans(table(frame, []), "id", 4).count()
        == choose_k(table(frame, []), "id", [2]).count()
        == 0
    )


@pytest.mark.parametrize(
    ("scores", "expected"),
    [([1, 2], "two first"), ([5, 0, 9, 5], "middle last first middle")],
)
def test_segments_are_named_by_rank(frame, scores, expected):
    names = SegmentNames(
        *(Segment(name, f"act {name}") for name in ("first", "middle", "last", "two"))
    )
    segments_df = name_segments(
        frame("cluster int, mean_score long", list(enumerate(scores))), "cluster", names
    )
    assert values(segments_df.orderBy("cluster"), "segment_name") == expected.split()
