"""Find the best split for every node on one level of a regression tree.

The search is exhaustive, but most nodes of a deep tree have few rows and most indicator features are 0. Indicators
are therefore aggregated only where they are set, and small nodes re-index their bins to just the occupied ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise, zip_longest

import numpy as np

from datalathe.models.binning import BINS

ROUNDING_TOLERANCE = 1e-12
# Nodes of similar size are searched together, in chunks small enough for their histograms to fit in the CPU cache.
_SIZE_CLASSES = np.array([2, 4, 8, 16])
_CHUNK_BINS = 4096
_BIN_MASK_ONE = np.min_scalar_type(2**BINS - 1).type(1)

# Two arrays of sums, indexed by (numeric feature, bin, node) and by (1-based indicator id, node).
Histograms = Sequence[np.ndarray]


def _split_gains(
    child_stats: np.ndarray, sizes: np.ndarray, min_leaf: int
) -> np.ndarray:
    """Return the per-row reduction in squared error, given a child's centred residual sum (real) and size (imaginary)."""
    size_product = sizes - child_stats.imag
    size_product *= child_stats.imag
    gains = np.square(child_stats.real)
    gains *= size_product >= min_leaf * (sizes - min_leaf)
    gains /= np.maximum(size_product, 1, out=size_product)
    return gains


def _dense_bin_ranks(
    bins: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the 0-based dense rank of each row's bin within its node. Rows must be contiguous by node."""
    bits = _BIN_MASK_ONE << bins
    return np.bitwise_count(
        np.bitwise_or.reduceat(bits, starts, axis=-1).repeat(lengths, axis=-1)
        & (bits - 1)
    )


class FeatureTypes:
    """Classifies features by their highest bin as numeric (``numbers``, more than two bins) or binary ``indicators``."""

    def __init__(self, top_bins: np.ndarray):
        self.count, self.numbers, self.indicators = len(top_bins), *map(
            np.flatnonzero, (top_bins > 1, top_bins == 1)
        )

    def codes(self, bins: np.ndarray) -> np.ndarray:
        """Encode each row as its numeric feature bins followed by the 1-based ids of its set indicators, zero-padded."""
        n_active = np.zeros(bins.shape[1], np.intp)
        max_active = bins[self.indicators].sum(axis=0).max(initial=0)
        indicator_ids = np.zeros(
            (max_active, len(n_active)), np.min_scalar_type(len(self.indicators))
        )
        for indicator_id, feature in enumerate(self.indicators, start=1):
            rows = np.flatnonzero(bins[feature] > 0)
            indicator_ids[n_active[rows], rows] = indicator_id
            n_active[rows] += 1
        return np.vstack([bins[self.numbers], indicator_ids]).T.copy()

    def histograms(
        self,
        codes: np.ndarray,
        node: np.ndarray,
        stats: np.ndarray,
        n_nodes: int,
        bins: int,
    ) -> Histograms:
        """Sum the per-row ``stats`` into histograms for each of ``n_nodes`` nodes. ``codes`` must be transposed."""
        by_bin = np.zeros((len(self.numbers), bins, n_nodes), complex)
        by_indicator = np.zeros((len(self.indicators) + 1, n_nodes), complex)
        dtype = np.min_scalar_type(n_nodes * max(bins, len(by_indicator))).type
        for histogram, indices in zip_longest(
            by_bin, codes * dtype(n_nodes) + node.astype(dtype), fillvalue=by_indicator
        ):
            np.add.at(histogram.ravel(), indices, stats)
        return by_bin, by_indicator

    def best(
        self, histograms: Histograms, sizes: np.ndarray, min_leaf: int
    ) -> tuple[np.ndarray, ...]:
        """Return each node's best gain, feature and split bin. Modifies the centred-residual ``histograms`` in place."""
        left, by_indicator = histograms
        for bin_idx in range(1, left.shape[1] - 1):
            left[:, bin_idx] += left[:, bin_idx - 1]
        bin_gains = _split_gains(left[:, :-1], sizes, min_leaf)
        gains = np.zeros((self.count, len(sizes)))
        gains[self.numbers], gains[self.indicators] = bin_gains.max(
            axis=1
        ), _split_gains(by_indicator[1:], sizes, min_leaf)
        feature = (gains * (1 + ROUNDING_TOLERANCE) >= gains.max(axis=0)).argmax(axis=0)
        (numeric_idx, node_idx), split_bin = np.nonzero(
            feature == self.numbers[:, None]
        ), np.zeros(len(sizes), np.uint8)
        split_bin[node_idx] = bin_gains[numeric_idx, :, node_idx].argmax(axis=1)
        return gains[feature, np.arange(len(sizes))] * sizes, feature, split_bin


class SplitSearch:
    """Searches for splits over one task's rows, given their ``bins`` as a (feature, row) matrix."""

    def __init__(self, bins: np.ndarray, min_leaf: int):
        self._bins = bins
        self._min_leaf = min_leaf
        self._kinds = FeatureTypes(bins.max(axis=1, initial=0))
        self._codes = self._kinds.codes(bins)

    def _search(
        self,
        rows: np.ndarray,
        lengths: np.ndarray,
        stats: np.ndarray,
        sizes: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Compute ``best`` for a chunk of nodes whose ``rows`` form contiguous runs of the given ``lengths``."""
        n_nodes = len(sizes)
        starts = lengths.cumsum() - lengths
        all_small = lengths.max() <= _SIZE_CLASSES[-1]
        codes = self._codes.take(rows, axis=0).T.copy()
        node = np.arange(n_nodes).repeat(lengths)
        numeric_codes = codes[: len(self._kinds.numbers)]
        if all_small:
            numeric_codes[:] = _dense_bin_ranks(numeric_codes, starts, lengths)
        histograms = self._kinds.histograms(
            codes, node, stats, n_nodes, int(numeric_codes.max(initial=1)) + 1
        )
        gain, feature, split_bin = self._kinds.best(histograms, sizes, self._min_leaf)
        if all_small:
            bins = self._bins[feature[node], rows]
            split_bin = np.maximum.reduceat(
                bins * (_dense_bin_ranks(bins, starts, lengths) <= split_bin[node]),
                starts,
            )
        return gain, feature, split_bin

    def best(
        self, rows: np.ndarray, node: np.ndarray, stats: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each node's largest squared-error reduction, the first feature achieving it, and the last left bin.

        ``stats`` holds each row's weighted, centred residual as its real part and its weight as its imaginary part.
        Nodes that contain none of the ``rows`` get zeros.
        """
        n_nodes = len(sizes)
        lengths = np.bincount(node, minlength=len(sizes))
        gain = np.zeros(n_nodes)
        feature = np.zeros(n_nodes, np.int32)
        split_bin = np.zeros(n_nodes, np.uint8)
        size_classes = np.searchsorted([0, *_SIZE_CLASSES], lengths).astype(np.uint8)
        node_order = size_classes.argsort(kind="stable")
        node_rank = np.empty(n_nodes, np.min_scalar_type(n_nodes))
        node_rank[node_order] = np.arange(n_nodes)
        row_order = node_rank[node].argsort(kind="stable")
        starts = np.append(0, lengths[node_order].cumsum())
        class_ends = np.bincount(
            size_classes, minlength=len(_SIZE_CLASSES) + 2
        ).cumsum()
        for max_bins, (class_start, class_end) in zip(
            [*_SIZE_CLASSES, BINS], pairwise(class_ends), strict=True
        ):
            for start, stop in pairwise(
                [*range(class_start, class_end, _CHUNK_BINS // max_bins), class_end]
            ):
                chunk = node_order[start:stop]
                idx = row_order[starts[start] : starts[stop]]
                gain[chunk], feature[chunk], split_bin[chunk] = self._search(
                    rows[idx], lengths[chunk], stats[idx], sizes[chunk]
                )
        return gain, feature, split_bin
