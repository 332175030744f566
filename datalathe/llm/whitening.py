"""Whiten quantised embeddings, so that their leading components are uncorrelated and have unit variance.

Each task aggregates the vectors' moments in exact integer arithmetic and emits only those sums. The fit is
therefore independent of partitioning and loses no precision at large offsets or row counts. The ``eigen`` module
computes the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, floor, size, when

from datalathe.functions.columns import ColumnLike, as_column
from datalathe.functions.tensors import all_between
from datalathe.llm.eigen import (
    characteristic_polynomial,
    largest_roots,
    compute_eigenvectors,
)
from datalathe.operators.batches import (
    from_matrix,
    map_batches,
    sum_over_batches,
    sum_over_tasks,
    to_matrix,
)

# Entries stay below this magnitude so that the difference of any two fits in a long.
MAX_ENTRY = 2**62
_LIMB_BITS = 16
_DIGIT_BITS, _DIGITS = 32, 6


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: the vector count, the exact sums, and each component's direction and variance."""

    n: int
    sums: tuple[int, ...]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]


def quantize(vector: ColumnLike, scale: float, offset: int = 0) -> Column:
    """Map each value to ``floor(scale * value) + offset``; null if any is null, non-finite or too large for a long."""
    limit = (MAX_ENTRY - abs(offset)) / scale
    quantized = F.transform(
        vector, lambda value: floor(value.cast("double") * scale) + offset
    )
    return when(all_between(vector, -limit, limit), quantized)


def _filter_valid_vectors(
    df: DataFrame, vector_column: str, *extra_columns: Column
) -> DataFrame:
    vectors_df = df.select(*extra_columns, as_column(vector_column).alias("vector"))
    return vectors_df.filter(all_between("vector", -MAX_ENTRY, MAX_ENTRY))


def _split_into_limbs(values: np.ndarray, bits: int, n_limbs: int) -> list[np.ndarray]:
    """Split integers into base ``2 ** bits`` limbs, least significant first. The last limb carries the sign."""
    return [
        *((values >> bits * i) & (2**bits - 1) for i in range(n_limbs - 1)),
        values >> bits * (n_limbs - 1),
    ]


def _compute_moments(vectors: np.ndarray) -> np.ndarray:
    """Compute the exact Gram matrix of a batch with a leading column of ones, using limbs that are exact as doubles."""
    augmented = np.column_stack([np.ones(len(vectors), np.int64), vectors])
    n_limbs = -(-int(np.abs(augmented).max()).bit_length() // _LIMB_BITS)
    limbs = list(
        enumerate(
            limb.astype(float)
            for limb in _split_into_limbs(augmented, _LIMB_BITS, n_limbs)
        )
    )
    limb_pairs = product(limbs, repeat=2)
    return sum(
        (a.T @ b).astype(np.int64).astype(object) << _LIMB_BITS * (i + j)
        for (i, a), (j, b) in limb_pairs
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[np.ndarray]]:
    """Yield a partition's moments, split into digits small enough to sum across partitions without long overflow."""
    moments = sum(
        _compute_moments(to_matrix(batch["vector"], np.int64)) for batch in batches
    )
    if isinstance(moments, np.ndarray):
        yield [
            digit.astype(np.int64)
            for digit in _split_into_limbs(moments, _DIGIT_BITS, _DIGITS)
        ]


def fit_whitening(
    df: DataFrame, n_components: int, vector_column: str = "vector"
) -> Whitening:
    """Fit up to ``n_components`` components to integer vectors, in descending order of population variance.

    Vectors are excluded if they are null, empty, contain a null or differ from the most common length (the longer
    one on ties). Duplicate rows all count. Components with equal variance get an orthonormal basis of their
    eigenspace. Zero-variance directions cannot be whitened, so fewer than two vectors yield no components.
    """
    valid_df = _filter_valid_vectors(df, vector_column)
    length_counts_df = valid_df.groupBy(size("vector").alias("length")).count()
    most_common = length_counts_df.orderBy(desc("count"), desc("length")).first()
    if most_common is None:
        return Whitening(0, (), np.zeros((0, 0)), np.zeros(0), 0.0)

    digits = sum_over_tasks(
        valid_df.filter(size("vector") == most_common.length),
        _compute_partition_moments,
    )
    moments = sum(
        digit.astype(object) << _DIGIT_BITS * position
        for position, digit in enumerate(digits)
    )
    n, sums = moments[0, 0], moments[0, 1:]
    # This is exactly n squared times the covariance of the centred vectors.
    scatter = n * moments[1:, 1:] - np.outer(sums, sums)
    eigenvalues = largest_roots(
        characteristic_polynomial(df.sparkSession, scatter), n_components
    )
    variances = np.array([eigenvalue / n**2 for eigenvalue in eigenvalues], float)
    return Whitening(
        n,
        tuple(sums),
        compute_eigenvectors(scatter, eigenvalues),
        variances,
        scatter.trace() / n**2,
    )


def whiten(
    df: DataFrame,
    model: Whitening,
    id_column: str = "vec_id",
    vector_column: str = "vector",
) -> DataFrame:
    """Return the id, ``whitened`` components and ``deviation`` of each vector, without a shuffle.

    ``deviation`` is exactly n squared times the squared distance to the mean, or null if that overflows a long.
    Vectors that the fit would exclude are dropped, and empty input yields empty output. Ids are passed through,
    and other columns are ignored.
    """
    mean_floor = np.array([total // model.n for total in model.sums], np.int64)
    remainders = np.array([total % model.n for total in model.sums], np.int64)
    projection = model.directions.T / np.sqrt(model.variances)

    def project_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        offsets = to_matrix(batch["vector"], np.int64) - mean_floor
        centred = offsets - remainders / model.n
        deviations = np.square(offsets * model.n - remainders).sum(axis=1)
        overflow_mask = (deviations < 0) | (
            np.square(centred * model.n).sum(axis=1) > 1.5 * 2.0**63
        )
        return [
            from_matrix(centred @ projection),
            pa.array(deviations, mask=overflow_mask),
        ]

    valid_df = _filter_valid_vectors(
        df, vector_column, as_column(id_column).alias("id")
    ).filter(size("vector") == len(model.sums))
    projected_df = map_batches(
        valid_df, project_batch, "whitened array<double>, deviation bigint", keep=["id"]
    )
    return projected_df.withColumnRenamed("id", id_column)


def identity_error(whitened_df: DataFrame) -> float:
    """Return the maximum absolute difference between the covariance of ``whitened`` and the identity; 0 if empty."""

    def compute_batch_moments(batch: pa.RecordBatch) -> list[np.ndarray]:
        values = to_matrix(batch["whitened"])
        return [np.array(len(values)), values.sum(axis=0), values.T @ values]

    totals = sum_over_batches(
        whitened_df.select("whitened").filter(size("whitened") > 0),
        compute_batch_moments,
    )
    if totals is None:
        return 0.0
    n, sums, gram = totals
    return float(
        np.abs(gram / n - np.outer(sums / n, sums / n) - np.eye(len(sums))).max()
    )


@dataclass(frozen=True)
class EmbeddingWhitening(Whitening):
    """A whitening model for real-valued embeddings, which are first quantised to ``steps`` levels per unit."""

    steps: float

    @classmethod
    def fit(
        cls,
        embeddings_df: DataFrame,
        n_components: int,
        steps: float,
        vector_column: str = "embedding",
    ) -> EmbeddingWhitening:
        """Fit the model on all embeddings whose values are finite; see ``fit_whitening``."""
        quantized_df = embeddings_df.select(
            quantize(vector_column, steps).alias("vector")
        )
        return cls(**vars(fit_whitening(quantized_df, n_components)), steps=steps)

    def transform(
        self,
        embeddings_df: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Project training or new embeddings, such as search queries, into the whitened space; see ``whiten``."""
        quantized_df = embeddings_df.select(
            as_column(id_column), quantize(vector_column, self.steps)
        ).toDF("id", "vector")
        return whiten(quantized_df, self, "id").withColumnRenamed("id", id_column)
