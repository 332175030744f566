"""Shared training utilities for the text models: bounded sampling and L-BFGS with gradients aggregated by Spark."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, try_divide

from datalathe.functions.numeric import seeded_uniform
from datalathe.llm.scanning import split_batches
from datalathe.operators.batches import (
    Arrays,
    serialize_arrays,
    sum_over_tasks,
    deserialize_arrays,
)
from datalathe.operators.joins import join_group_values, join_lookup
from datalathe.runtime import checkpoint, get_parallelism

_LBFGS_HISTORY_SIZE = 8
_SUFFICIENT_DECREASE = 1e-4


def bounded_sample(
    df: DataFrame,
    id_column: str,
    max_rows: int,
    keys: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Deterministically downsample each group to about ``max_rows`` rows, keeping groups within the limit in full."""
    fractions = df.groupBy(*keys).agg(
        try_divide(lit(max_rows), count("*")).alias("_share")
    )
    sampled_df = join_group_values(df, fractions, keys).filter(
        seeded_uniform(seed, id_column) <= col("_share")
    )
    return sampled_df.drop("_share")


def labelled_sample(texts: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Join a bounded sample of ``(id, label)`` rows to ``(id, text)`` and return the distinct ``(text, label)`` pairs.

    Null labels and null ids are dropped. Labels are sampled before the join, so the corpus only needs to be scanned.
    """
    sampled_labels = bounded_sample(labels.dropna().distinct(), "id", max_rows)
    examples = (
        join_lookup(texts, sampled_labels, ["id"], "inner", rescan=True)
        .select("text", "label")
        .distinct()
    )
    return checkpoint(examples.coalesce(get_parallelism(texts)))


class LossEvaluation(NamedTuple):
    """A loss, its gradient and an estimate of the diagonal of its Hessian."""

    loss: np.ndarray
    gradient: np.ndarray
    curvature: np.ndarray


def build_distributed_objective(
    examples: DataFrame,
    encode: Callable[[pa.RecordBatch], Arrays],
    loss_fn: Callable[[np.ndarray, Arrays], LossEvaluation],
    penalty: np.ndarray,
) -> Callable[[np.ndarray], LossEvaluation]:
    """Encode the examples once and return an objective that sums ``loss_fn`` over them, plus an L2 ``penalty``."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch({"block": [serialize_arrays(encode(batch))]})

    encoded_df = checkpoint(examples.mapInArrow(encode_partition, "block binary"))

    def objective(weights: np.ndarray) -> LossEvaluation:
        def evaluate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[LossEvaluation]:
            return (
                loss_fn(weights, deserialize_arrays(block.as_py()))
                for batch in batches
                for block in batch["block"]
            )

        loss, gradient, curvature = sum_over_tasks(encoded_df, evaluate_partition) or (
            0.0,
            0.0,
            0.0,
        )
        return LossEvaluation(
            loss + penalty @ weights**2 / 2,
            gradient + penalty * weights,
            curvature + penalty,
        )

    return objective


def _lbfgs_direction(
    current: LossEvaluation, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction with the two-loop recursion, preconditioned by the inverse Hessian diagonal."""
    direction, alphas = -current.gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    direction = direction / current.curvature
    if not history:
        return direction.clip(-1, 1)
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ (grad_diff / current.curvature))
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def minimise_lbfgs(
    objective: Callable[[np.ndarray], LossEvaluation],
    weights: np.ndarray,
    max_passes: int,
    tolerance: float = 1e-3,
) -> np.ndarray:
    """Minimise a convex loss with L-BFGS.

    Stops once the predicted relative decrease is at most ``tolerance``, or after ``max_passes`` evaluations.
    """
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    current = objective(weights)
    step = _lbfgs_direction(current, history)
    for _ in range(max_passes - 1):
        trial = objective(weights + step)
        if not trial.loss <= current.loss + _SUFFICIENT_DECREASE * (
            current.gradient @ step
        ):
            step = step / 4
            continue
        if step @ (grad_diff := trial.gradient - current.gradient) > 0:
            history.append((step, grad_diff))
        weights, current = weights + step, trial
        step = _lbfgs_direction(current, history)
        if -(current.gradient @ step) <= tolerance * current.loss:
            break
    return weights
