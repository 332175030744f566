import numpy as np
import pytest
from datalathe.models.split_search import SplitSearch
from tests.helpers import values


@pytest.mark.parametrize("widths", [(32, 2, 1, 5, 2, 2), (2, 2, 2), (7,)])
def test_finds_best_numeric_or_binary_split_across_node_sizes(widths):
    rng, node_ids = np.random.default_rng(0), np.arange(40).repeat(np.arange(2, 42))
    bins = rng.integers(0, widths, (len(node_ids), len(widths)), np.uint8).T
    labels = rng.normal(size=len(node_ids))
    node_ids, node_sizes = rng.permutation(node_ids), np.bincount(node_ids) * 1.0
    residuals = labels - (np.bincount(node_ids, labels) / node_sizes)[node_ids]
    gains, features, thresholds = SplitSearch(bins, 1).best(
        np.arange(len(node_ids)), node_ids, residuals + 1j, node_sizes
    )

    def compute_gain(node_id, column, threshold):
        children = (
            residuals[(node_ids == node_id) & (column <= threshold)],
            residuals[(node_ids == node_id) & (column > threshold)],
        )
        return sum(child.sum() ** 2 / len(child) for child in children if len(child))

    expected = [
        max(
            compute_gain(node_id, column, threshold)
            for column in bins
            for threshold in range(31)
        )
        for node_id in range(40)
    ]
    assert gains == pytest.approx(expected)
    assert [
        compute_gain(node_id, bins[features[node_id]], thresholds[node_id])
        for node_id in range(40)
    ] == pytest.approx(expected)
