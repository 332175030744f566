"""Find a longest common subsequence (LCS) of two arrays in linear space (Hirschberg, 1975)."""

from __future__ import annotations

import numpy as np


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``. Each DP row is bit-packed into one integer."""
    all_ones = row = (1 << len(right)) - 1
    for value in left:
        matched = row & int.from_bytes(
            np.packbits(right == value, bitorder="little").tobytes(), "little"
        )
        row = ((row + matched) | (row - matched)) & all_ones
    increments = np.frombuffer(
        (row ^ all_ones).to_bytes(len(right) // 8 + 1, "little"), np.uint8
    )
    return np.append(
        0,
        np.unpackbits(increments, count=len(right), bitorder="little").cumsum(
            dtype=np.int64
        ),
    )


def _hirschberg_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    if np.array_equal(left, right[: len(left)]):
        return np.ones(len(left), bool)
    if len(left) == 1 or len(right) == 0:
        return np.full(len(left), left[0] in right)
    head = left[: len(left) // 2]
    tail = left[len(left) // 2 :]
    split_index = (
        _lcs_prefix_lengths(head, right)
        + _lcs_prefix_lengths(tail[::-1], right[::-1])[::-1]
    ).argmax()
    return np.concatenate(
        [
            _hirschberg_mask(head, right[:split_index]),
            _hirschberg_mask(tail, right[split_index:]),
        ]
    )


def lcs_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the elements of ``left`` that form a longest common subsequence with ``right``."""
    mask = np.isin(left, right)
    mask[mask] = _hirschberg_mask(left[mask], right[np.isin(right, left)])
    return mask
