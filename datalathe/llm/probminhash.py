"""Weighted shingling, probability Jaccard similarity, and the ProbMinHash sketch that estimates it.

See Moulton and Jiang (2018) for the similarity, which reduces to the standard Jaccard index when all weights
are equal, and Ertl (2020) for the sketch.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from datalathe.llm.scanning import WordBatch, extend_hash, mix64, slice_by_bytes


class ShingleBag(NamedTuple):
    """The sorted hashes of a text's distinct shingles, and their weights."""

    keys: np.ndarray
    weights: np.ndarray

    def fingerprint(self) -> bytes:
        """Return a 128-bit hash that is identical for equal bags."""
        return hashlib.sha256(self.keys.tobytes() + self.weights.tobytes()).digest()[
            :16
        ]


def build_shingle_bags(texts: pa.Array, shingle_words: int) -> Iterator[ShingleBag]:
    """Yield a weighted bag of ``shingle_words``-word shingles for each text.

    Weights are 1 + ln(count), so that a repeated line cannot dominate. A text with fewer than ``shingle_words``
    words, or none at all, becomes a single shingle.
    """
    for batch_slice in slice_by_bytes(texts):
        words = WordBatch(texts[batch_slice])
        ngram_hashes = [words.hashes]
        for offset in range(1, shingle_words):
            ngram_hashes.append(
                extend_hash(ngram_hashes[-1][:-1], 0) + words.hashes[offset:]
            )
        text_bounds = words.characters.bounds
        text_hashes = words.hash_spans(text_bounds[:-1] + 1, text_bounds[1:])
        for row, (start, stop) in enumerate(pairwise(words.bounds)):
            offset = min(shingle_words, stop - start) - 1
            shingles = (
                ngram_hashes[offset][start : stop - offset]
                if stop > start
                else text_hashes[row : row + 1]
            )
            keys, counts = np.unique(shingles, return_counts=True)
            yield ShingleBag(keys, 1 + np.log(counts))


def compute_signature(bag: ShingleBag, n_registers: int) -> np.ndarray:
    """Compute the ProbMinHash signature: for each register, 32 hash bits of the shingle with the earliest arrival.

    Each shingle seeds a Poisson process with a rate equal to its weight, and each arrival is assigned to a random
    register. A shingle stops generating arrivals once it can no longer lower any register's minimum time.
    """
    min_times = np.full(n_registers, np.inf)
    min_keys = np.zeros(n_registers, np.uint64)
    keys = bag.keys
    weights = bag.weights
    last_times = 0.0
    n_drawn = 0
    # Filling all registers takes about this many arrivals per shingle, so small bags draw several per iteration.
    n_draws = math.ceil(n_registers * (math.log(n_registers) + 1) / len(keys))
    while len(keys):
        random_bits = mix64(
            extend_hash(
                keys, np.arange(n_drawn, n_drawn + n_draws, dtype=np.uint64)[:, None]
            )
        )
        times = (
            last_times
            - np.log(((random_bits >> 32).view(np.int64) + 0.5) / 2**32).cumsum(axis=0)
            / weights
        )
        register_indices = (
            ((random_bits & 0xFFFFFFFF) * n_registers >> 32).view(np.int64).ravel()
        )
        np.minimum.at(min_times, register_indices, times.ravel())
        min_indices = np.flatnonzero(min_times[register_indices] == times.ravel())
        min_keys[register_indices[min_indices]] = keys[min_indices % len(keys)]
        is_active = times[-1] < min_times.max()
        keys = keys[is_active]
        weights = weights[is_active]
        last_times = times[-1, is_active]
        n_drawn = n_drawn + n_draws
        n_draws += 2
    return (min_keys >> 32).astype(np.uint32)


def probability_jaccard(a: ShingleBag, b: ShingleBag) -> float:
    """Compute the exact similarity: the sum over shared shingles ``i`` of ``1 / sum_j max(a_j / a_i, b_j / b_i)``."""
    _, a_indices, b_indices = np.intersect1d(
        a.keys, b.keys, assume_unique=True, return_indices=True
    )
    order = np.argsort(a.weights[a_indices] / b.weights[b_indices])
    a_weights = a.weights[a_indices[order]]
    b_weights = b.weights[b_indices[order]]
    # When sorted by weight ratio, the maximum is b's term for earlier shingles and a's term for the rest.
    a_sums = a.weights.sum() - (a_weights.cumsum() - a_weights)
    b_sums = b.weights.sum() - b_weights.sum() + (b_weights.cumsum() - b_weights)
    return float((1 / (a_sums / a_weights + b_sums / b_weights)).sum())


def similarity_upper_bounds(
    bag: ShingleBag, candidates: Sequence[ShingleBag]
) -> np.ndarray:
    """Compute vectorized upper bounds on the similarity of ``bag`` to each candidate, exact for equal weights."""
    keys, weights = (np.concatenate(column) for column in zip(*candidates, strict=True))
    candidate_indices = np.repeat(
        np.arange(len(candidates)), [len(candidate.keys) for candidate in candidates]
    )
    positions = np.searchsorted(bag.keys, keys).clip(max=len(bag.keys) - 1)
    is_shared = bag.keys[positions] == keys
    unshared_weights = np.bincount(candidate_indices, weights * ~is_shared)
    return np.bincount(
        candidate_indices,
        is_shared
        / (
            bag.weights.sum() / bag.weights[positions]
            + unshared_weights[candidate_indices] / weights
        ),
    )
