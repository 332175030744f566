import numpy as np
import pytest

from datalathe.operators import cells as cell_search
from datalathe.operators import grid
from datalathe.operators.cells import partition_into_cells
from datalathe.operators.components import connected_components
from datalathe.operators.neighbours import (
    calibrate_n_probes,
    knn_join,
    knn_self_join,
    search_grid,
)
from tests import brute_force
from tests.helpers import rows


def table(frame, points, id_column="id"):
    return frame(
        f"{id_column} long, vector array<double>",
        list(enumerate(np.asarray(points, float).tolist())),
    )


def test_exact_search_handles_ties_and_many_duplicates(frame, any_size):
    points = np.random.default_rng(0).integers(0, 7, (450, 3)).astype(float)
    points[::3] = 2
    sq_distances = np.square(brute_force.distances(points, points)).round()
    np.fill_diagonal(sq_distances, np.inf)
    nearest = sq_distances.argsort(axis=1, kind="stable")[:, :2]
    expected = [
        (query, rank + 1, neighbour, sq_distances[query, neighbour])
        for (query, rank), neighbour in np.ndenumerate(nearest)
    ]
    assert rows(knn_self_join(table(frame, points), "id", "vector", 2)) == expected


def test_grid_splits_dense_cells_and_finds_nearest_neighbours_within_radius(
    frame, as_if_large
):
    points = np.random.default_rng(0).normal(size=(240, 5))
    points[::3] = 0.5 + points[::3] / 100
    corpus = table(frame, points, "neighbor_id")
    spatial_grid = grid.Grid.over(corpus, 1.5)
    assigned_df = spatial_grid.place(corpus, "neighbor_id")
    assert (
        max(size for _, size in rows(assigned_df.groupBy("piece").count()))
        <= grid.PIECE_ROWS
    )
    distances = brute_force.distances(points, points)
    nearest = np.ndenumerate(distances.argsort(axis=1)[:, :4])
    expected = [
        (query, rank + 1, neighbour)
        for (query, rank), neighbour in nearest
        if distances[query, neighbour] <= 1.5
    ]
    assert (
        rows(
            search_grid(assigned_df, spatial_grid, 4).select(
                "query_id", "place", "neighbor_id"
            )
        )
        == expected
    )


def test_distance_bounds_prune_most_cells_for_clustered_vectors(frame):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(800, 8))
        + 30 * rng.normal(size=(16, 8))[rng.integers(0, 16, 800)]
    )
    _, cell_map = partition_into_cells(table(frame, points))
    assert cell_map.within(points, 3.0).mean() < 0.2


def test_fraction_of_pairs_compared_decreases_with_corpus_size(frame):
    fractions = []
    for n in (500, 4000, 32_000):
        queries, points = np.split(
            np.random.default_rng(n).normal(size=(n + 200, 12)), [200]
        )
        assigned_df, cell_map = partition_into_cells(
            table(frame, points, "neighbor_id")
        )
        n_probes = calibrate_n_probes(
            table(frame, queries, "query_id"), assigned_df, cell_map, 2, 0.9
        )
        fractions.append(
            (cell_map.closest(queries, n_probes, 2) @ cell_map.sizes).mean() / n
        )
    assert (
        fractions[0] > fractions[1] > fractions[2] and fractions[2] < fractions[0] / 2
    )


def test_approximate_search_meets_target_recall(frame):
    points = np.random.default_rng(0).normal(size=(1200, 12))
    points[:150] = 1 + points[:150] / 1000
    actual = knn_self_join(
        table(frame, points), "id", "vector", 2, recall=0.9
    ).toPandas()
    sq_distances = np.square(brute_force.distances(points, points))
    np.testing.assert_allclose(
        actual.distance, sq_distances[actual.id, actual.neighbor_id]
    )
    assert (
        len(actual) == 2400
        and 0.87
        < np.mean(actual.distance <= np.sort(sq_distances)[actual.id, 2] + 1e-9)
        < 1
    )


@pytest.mark.parametrize("recall", [None, 0.9])
@pytest.mark.parametrize(
    ("corpus", "expected"), [([], []), ([[3, 4]], [(0, 1, 0, 25.0)])]
)
def test_knn_join_handles_corpus_smaller_than_k(frame, corpus, expected, recall):
    assert (
        rows(
            knn_join(
                table(frame, [[0, 0]], "query_id"),
                table(frame, corpus, "neighbor_id"),
                2,
                recall,
            )
        )
        == expected
    )


def test_connected_components_of_chain_and_star_graphs(frame, any_size):
    chain = np.random.default_rng(0).permutation(150).tolist()
    edges = [(0, *pair) for pair in zip(chain, chain[1:], strict=False)] + [
        (0, 500, 500)
    ]
    edges += [(1, 0, leaf) for leaf in range(1, 100)] + [(1, 120, 121)]
    actual = connected_components(frame("graph int, a long, b long", edges)).toPandas()
    assert sorted(actual.groupby(["graph", "component"]).size()) == [1, 2, 100, 150]
    assert (actual.node == actual.component).sum() == 4


def test_unpruned_search_shuffles_each_query_once_and_limits_candidates(
    frame, monkeypatch
):
    original_join = cell_search.meet_in_tiles
    row_counts = []

    def record_row_counts(queries, *args):
        candidates = original_join(queries, *args)
        row_counts.append((queries.rows.count(), candidates.count()))
        return candidates

    monkeypatch.setattr(cell_search, "meet_in_tiles", record_row_counts)
    points = np.random.default_rng(0).normal(size=(900, 64))
    actual = rows(knn_self_join(table(frame, points), "id", "vector", 1))
    assert [row[2] for row in actual] == list(
        brute_force.distances(points, points).argsort()[:, 1]
    )
    assert all(
        n_query_rows <= 900 and n_candidates < 15 * 900
        for n_query_rows, n_candidates in row_counts
    )
