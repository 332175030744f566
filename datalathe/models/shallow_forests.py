"""Shallow regression trees for large tables, trained together from histograms aggregated by Spark.

One pass over the data builds one level of every tree in a group. Unlike MLlib, it skips out-of-bag rows, indicator
features that are 0, and the larger child of each split, whose histograms are derived by subtraction from its parent's.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from datalathe.models.binning import BINS, Edges
from datalathe.models.deep_forests import bin_matrix, grove_row, store_groves
from datalathe.models.groves import Grove
from datalathe.models.split_search import ROUNDING_TOLERANCE, FeatureTypes
from datalathe.operators.batches import Arrays, sum_over_tasks

MAX_SHALLOW_DEPTH = 6
# Budget for the number of histogram entries on the last level of a tree group.
GROVE_ENTRIES = 2**20


def _compute_level_histograms(
    batches: Iterator[pa.RecordBatch],
    kinds: FeatureTypes,
    seeds: Sequence[Sequence[int]],
    levels: Sequence[Arrays],
    counted: np.ndarray,
) -> Iterator[Arrays]:
    """Yield this partition's totals and histograms for each root, or for the ``counted`` node of each sibling pair."""
    if not (batch_list := list(batches)):
        return
    table = pa.Table.from_batches(batch_list)
    bins = bin_matrix(table["bins"])
    label = table["label"].to_numpy()
    codes = kinds.codes(bins.T)
    n_pairs = (2 ** len(levels) + 1) // 2
    tree_sums = []
    for root, seed in enumerate(seeds):
        draws = np.random.default_rng(
            [*seed, TaskContext.get().partitionId()]
        ).integers(len(label), size=len(label))
        weights = np.bincount(draws)
        rows = np.flatnonzero(weights > 0)
        node, row_offsets = np.full(len(rows), root), rows * bins.shape[1]
        for feature, split_bin, *_ in levels:
            node = 2 * node + (
                bins.take(row_offsets + feature.take(node)) > split_bin.take(node)
            )
        rows, node = (values.compress(counted.take(node)) for values in (rows, node))
        row_stats = weights.take(rows) * (label.take(rows) + 1j)
        pair = (node - (root << len(levels))) >> 1
        totals = np.zeros(n_pairs, complex)
        np.add.at(totals, pair, row_stats)
        tree_sums.append(
            (
                totals,
                *kinds.histograms(
                    codes.take(rows, axis=0).T.copy(), pair, row_stats, n_pairs, BINS
                ),
            )
        )
    yield [np.concatenate(arrays, axis=-1) for arrays in zip(*tree_sums, strict=True)]


def _derive_sibling_histograms(
    parents: np.ndarray, child_sums: np.ndarray, is_right: np.ndarray | bool
) -> np.ndarray:
    """Return the sums of all children, left before right, by subtracting each known child from its parent."""
    siblings = parents - child_sums
    pairs = np.stack(
        [
            np.where(is_right, siblings, child_sums),
            np.where(is_right, child_sums, siblings),
        ],
        axis=-1,
    )
    return pairs.reshape(*parents.shape[:-1], 2 * parents.shape[-1])


def _fit_tree_group(
    rows: DataFrame,
    kinds: FeatureTypes,
    trees: Sequence[int],
    depth: int,
    min_leaf: int,
    seed: int,
) -> pa.Table:
    """Fit a group of trees level by level.

    Every level is stored in full. Rows that reach a leaf are routed to its left child, which again finds no split.
    """
    levels = []
    feature_gains = np.zeros((len(trees), kinds.count))
    seeds = [(seed, tree) for tree in trees]

    def aggregate_histograms(counted: np.ndarray) -> Arrays:
        partition_fn = partial(
            _compute_level_histograms,
            kinds=kinds,
            seeds=seeds,
            levels=levels,
            counted=counted,
        )
        return sum_over_tasks(
            rows, partition_fn, GROVE_ENTRIES * np.dtype(complex).itemsize // 2
        )

    sums, node_count = aggregate_histograms(np.ones(len(trees), bool)), 0
    for level in range(depth):
        totals, by_bin, by_indicator = sums
        nodes = np.arange(len(totals))
        sizes = totals.imag
        node_count = node_count + len(totals)
        means = totals.real / np.maximum(sizes, 1)
        gain, feature, split_bin = kinds.best(
            [h - h.imag * means for h in (by_bin, by_indicator)], sizes, min_leaf
        )
        is_split = (sizes >= 2 * min_leaf) & (
            gain > sizes * np.square(ROUNDING_TOLERANCE * means)
        )
        split_bin[~is_split] = BINS
        np.add.at(feature_gains, (nodes >> level, feature), gain * is_split)
        levels.append(
            (
                feature,
                split_bin,
                ((node_count + 2 * nodes) * is_split).astype(np.int32),
                means,
            )
        )
        bin_mask = (feature == kinds.numbers[:, None, None]) & (
            np.arange(BINS)[:, None] > split_bin
        )
        indicator_mask = (feature == kinds.indicators[:, None]) & is_split
        right_totals = by_bin.sum(axis=(0, 1), where=bin_mask) + by_indicator[1:].sum(
            axis=0, where=indicator_mask
        )
        if level + 1 < depth:
            is_right = 2 * right_totals.imag < sizes
            smaller_child_sums = aggregate_histograms(
                np.column_stack([~is_right, is_right]).ravel()
            )
            sums = [
                _derive_sibling_histograms(*pair, is_right)
                for pair in zip(sums, smaller_child_sums, strict=True)
            ]
    leaf_totals = _derive_sibling_histograms(totals, right_totals, True)
    levels.append(
        (
            *np.zeros((3, len(leaf_totals)), np.uint8),
            leaf_totals.real / np.maximum(leaf_totals.imag, 1),
        )
    )
    return grove_row(
        trees[0], list(map(np.concatenate, zip(*levels, strict=True))), feature_gains
    )


def fit_shallow_tree_groups(
    rows: DataFrame, edges: Edges, trees: range, depth: int, min_leaf: int, seed: int
) -> list[Grove]:
    """Fit and store the trees with ids in ``trees``, each on a bootstrap sample of all rows.

    ``rows`` has the same format as the input to ``grow_deep_groves``.
    """
    kinds = FeatureTypes(np.array(list(map(len, edges))))
    entries_per_tree = 2 ** (depth - 1) * (
        len(kinds.numbers) * BINS + len(kinds.indicators) + 1
    )
    tree_groups = batched(trees, max(1, GROVE_ENTRIES // entries_per_tree))
    fitted = pa.concat_tables(
        _fit_tree_group(rows, kinds, group, depth, min_leaf, seed)
        for group in tree_groups
    )
    return store_groves(rows.sparkSession.createDataFrame(fitted))
