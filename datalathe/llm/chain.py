"""The forward-backward algorithm for a two-state chain, implemented as a vectorized parallel scan.

The up-sweep multiplies adjacent potential matrices pairwise until one remains, and the down-sweep propagates the
messages. For a chain of length n, this takes O(n) work but only O(log n) array operations.
"""

from __future__ import annotations

import numpy as np


def _normalized_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply small matrices batched along the last axis, normalizing each product to sum to 1."""
    product = left[:, 0, None] * right[None, 0] + left[:, 1, None] * right[None, 1]
    return product / product.sum(axis=(0, 1))


def _interleave(even: np.ndarray, odd: np.ndarray, length: int) -> np.ndarray:
    merged = np.empty((*even.shape[:2], length))
    merged[..., 0::2], merged[..., 1::2] = even, odd[..., : length // 2]
    return merged


def _compute_messages(potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the incoming forward message (a row vector) and backward message (a column vector) for each step."""
    length = potentials.shape[-1]
    if length <= 1:
        return np.full((1, 2, length), 0.5), np.full((2, 1, length), 0.5)
    left = np.ascontiguousarray(potentials[..., 0::2])
    right = np.concatenate(
        [potentials[..., 1::2], np.eye(2)[..., None]][: 1 + length % 2], axis=-1
    )
    forward, backward = _compute_messages(_normalized_matmul(left, right))
    return (
        _interleave(forward, _normalized_matmul(forward, left), length),
        _interleave(_normalized_matmul(right, backward), backward, length),
    )


def forward_backward(potentials: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the pairwise state marginals at each step and the log partition function.

    ``potentials[i, j, t]`` is the potential of the transition from state ``i`` to state ``j`` at step ``t``. A step
    with two equal rows is independent of the previous state. Use one to start a chain or to concatenate several chains.
    """
    forward, backward = _compute_messages(potentials)
    forward_scores = forward.swapaxes(0, 1) * potentials
    pair_scores = forward_scores * backward.swapaxes(0, 1)
    return pair_scores / pair_scores.sum(axis=(0, 1)), float(
        np.log(forward_scores.sum(axis=(0, 1))).sum()
    )
