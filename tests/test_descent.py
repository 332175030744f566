import numpy as np
import pytest

from datalathe.operators import descent
from datalathe.operators.descent import approximate_neighbours, build_neighbour_graph
from tests import brute_force
from tests.helpers import rows


def table(frame, points):
    return frame(
        "node long, vector array<double>",
        list(enumerate(np.asarray(points, float).tolist())),
    )


def compute_exact_recall(neighbours, points) -> float:
    squared_distances = np.square(brute_force.distances(points, points))
    np.testing.assert_allclose(
        neighbours.distance,
        squared_distances[neighbours.node, neighbours.neighbor_id],
        atol=1e-12,
    )
    assert len(
        neighbours.drop_duplicates(["node", "neighbor_id"]).query("node != neighbor_id")
    ) == 2 * len(points)
    return np.mean(
        neighbours.distance <= np.sort(squared_distances)[neighbours.node, 2] + 1e-9
    )


def test_meets_target_recall_with_hub_and_many_duplicates(frame, any_size):
    points = np.random.default_rng(0).normal(size=(900, 32))
    points[::3], points[1] = points[0], 0
    neighbours = approximate_neighbours(
        table(frame, points), "node", "vector", 2, 0.9
    ).toPandas()
    assert 0.9 <= compute_exact_recall(neighbours, points) < 1
    assert neighbours.query("node in (0, 9)").sort_values(
        ["node", "place"]
    ).neighbor_id.tolist() == [3, 6, 0, 3]


def test_pair_comparisons_scale_roughly_linearly(frame):
    small_graph, large_graph = (
        build_neighbour_graph(
            table(frame, np.random.default_rng(n).normal(size=(n, 10))), 2, 0.9
        )
        for n in (1000, 8000)
    )
    assert min(small_graph.recall, large_graph.recall) >= 0.9
    assert (
        large_graph.pairs_compared < 2 * 8 * small_graph.pairs_compared
        and large_graph.pairs_compared < 0.15 * 8000**2 / 2
    )


def test_graph_is_independent_of_partitioning(frame):
    nodes = table(frame, np.random.default_rng(0).normal(size=(400, 32)))
    first, second = (
        build_neighbour_graph(nodes.repartition(n_partitions), 2, 0.5)
        for n_partitions in (1, 5)
    )
    assert (
        first.recall < 1
        and first[1:] == second[1:]
        and rows(first.links) == rows(second.links)
    )


def test_stalled_graph_increases_degree_then_falls_back_to_exact_search(
    frame, monkeypatch
):
    for name, value in {"DEGREE": 4, "MAX_DEGREE": 8, "MIN_GAIN": 0.5}.items():
        monkeypatch.setattr(descent, name, value)
    points = np.random.default_rng(0).normal(size=(500, 32))
    assert (
        compute_exact_recall(
            approximate_neighbours(
                table(frame, points), "node", "vector", 2, 0.99
            ).toPandas(),
            points,
        )
        == 1
    )


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([[1]], []),
        ([[1], [1]], [(0, 1, 1, 0), (1, 1, 0, 0)]),
        ([[1], [3]], [(0, 1, 1, 4), (1, 1, 0, 4)]),
    ],
)
def test_fewer_rows_than_neighbours(frame, points, expected):
    assert (
        rows(approximate_neighbours(table(frame, points), "node", "vector", 2, 0.9))
        == expected
    )


def test_large_table_meets_target_recall_without_shuffling_vectors_per_edge(
    frame, monkeypatch
):
    monkeypatch.setattr(descent, "MAX_REFINED_NODES", 500)
    monkeypatch.setattr(
        descent,
        "_refine",
        lambda *_: pytest.fail("Vectors were shuffled along the links."),
    )
    points = np.random.default_rng(0).normal(size=(1500, 32))
    points[::5] = points[0]
    neighbours = approximate_neighbours(
        table(frame, points), "node", "vector", 2, 0.9
    ).toPandas()
    assert 0.9 <= compute_exact_recall(neighbours, points) < 1
