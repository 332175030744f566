"""Linear algebra on DataFrames: sparse matrix multiplication, and decompositions of tall-and-skinny matrices."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    pmod,
    struct,
    xxhash64,
)

from datalathe.operators.batches import (
    from_matrix,
    map_batches,
    sum_over_batches,
    to_matrix,
)
from datalathe.runtime import create_local_df

TILE_SIZE = 512


def _pack_strips(entries: DataFrame, n_blocks: int, side: str) -> DataFrame:
    """Group ``(inner, outer, value)`` entries into strips: one row per inner index and block of outer indices."""
    renamed_df = entries.toDF("inner", "outer", "value")
    entry = struct("outer", col("value").cast("double").alias("value"))
    block_id = pmod(xxhash64("outer"), lit(n_blocks)).alias(f"{side}_block")
    return renamed_df.groupBy("inner", block_id).agg(collect_list(entry).alias(side))


def _dense_tile(strips: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the strips' outer indices, a dense value matrix with one row per strip, and a mask of stored entries."""
    entry_lists = strips.combine_chunks()
    outer = entry_lists.flatten().field("outer").dictionary_encode()
    indices = (entry_lists.value_parent_indices().to_numpy(), outer.indices.to_numpy())
    values, mask = np.zeros((2, len(entry_lists), len(outer.dictionary)))
    values[indices], mask[indices] = entry_lists.flatten().field("value").to_numpy(), 1
    return outer.dictionary, values, mask


def _multiply_tile(strips: pa.Table) -> pa.Table:
    row_ids, left, left_mask = _dense_tile(strips["left"])
    column_ids, right, right_mask = _dense_tile(strips["right"])
    term_counts = (left_mask.T @ right_mask).astype(np.int64)
    i, j = np.nonzero(term_counts)
    return pa.table(
        {
            "i": row_ids.take(i),
            "j": column_ids.take(j),
            "v": (left.T @ right)[i, j],
            "terms": term_counts[i, j],
        }
    )


def matmul(left: DataFrame, right: DataFrame, tile_side: int = TILE_SIZE) -> DataFrame:
    """Multiply two sparse matrices in coordinate (COO) format ``(i, j, v)``, with one non-null row per entry.

    The result also counts the ``terms`` in each sum, and omits entries that have none. Joining individual
    entries would emit one row per term. Instead, blocks are joined on the inner index and multiplied in tiles
    of about ``tile_side`` indices per dimension, and each tile emits only its partial sums.
    """

    def estimate_block_counts(entries: DataFrame) -> list[int]:
        sizes = entries.agg(
            *(hll_sketch_estimate(hll_sketch_agg(xxhash64(axis))) for axis in "ij")
        ).first()
        return [size // tile_side + 1 for size in sizes]

    (n_row_blocks, n_inner_blocks), (_, n_column_blocks) = estimate_block_counts(
        left
    ), estimate_block_counts(right)
    joined_df = _pack_strips(left.select("j", "i", "v"), n_row_blocks, "left").join(
        _pack_strips(right.select("i", "j", "v"), n_column_blocks, "right"), "inner"
    )
    tiled_df = joined_df.withColumn(
        "inner", pmod(xxhash64("inner"), lit(n_inner_blocks))
    )
    i_type = left.schema["i"].dataType.simpleString()
    j_type = right.schema["j"].dataType.simpleString()
    schema = f"i {i_type}, j {j_type}, v double, terms bigint"
    partial_sums = tiled_df.groupBy("left_block", "right_block", "inner").applyInArrow(
        _multiply_tile, schema
    )
    return partial_sums.groupBy("i", "j").agg(
        F.sum("v").alias("v"), F.sum("terms").alias("terms")
    )


@dataclass(frozen=True)
class Moments:
    """The count, mean and scatter matrix (centred cross-product sums) of a set of vectors."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @property
    def gram(self) -> np.ndarray:
        """The Gram matrix (uncentred cross-product sums)."""
        return self.scatter + self.n * np.outer(self.mean, self.mean)


def vector_moments(df: DataFrame, vector_column: str) -> Moments | None:
    """Compute the moments of finite, equal-length vectors in one pass. Return ``None`` for empty input."""
    vectors = df.select(vector_column)
    first_row = vectors.first()
    if first_row is None:
        return None
    # Shift by one of the vectors to avoid catastrophic cancellation when the data lies far from the origin.
    offset = np.array(first_row[0], dtype=float)

    def compute_partial_sums(batch: pa.RecordBatch) -> list[np.ndarray]:
        shifted = to_matrix(batch[vector_column]) - offset
        return [np.array(len(shifted)), shifted.sum(axis=0), shifted.T @ shifted]

    n, total, cross_products = sum_over_batches(vectors, compute_partial_sums)
    return Moments(
        int(n), offset + total / n, cross_products - np.outer(total, total) / n
    )


def eigendecompose(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the descending eigenvalues of a symmetric positive semi-definite matrix and its unit eigenvectors as rows.

    Each eigenvector's sign is chosen so that its largest-magnitude entry (the first, in case of ties) is positive.
    """
    eigenvalues, column_vectors = np.linalg.eigh(matrix)
    eigenvectors = column_vectors.T[::-1]
    dominant_entries = eigenvectors[
        np.arange(len(eigenvectors)), np.abs(eigenvectors).round(12).argmax(axis=1)
    ]
    return (
        np.maximum(eigenvalues[::-1], 0),
        eigenvectors * np.sign(dominant_entries)[:, None],
    )


def covariance_eigenpairs(df: DataFrame, vector_column: str) -> DataFrame:
    """Eigendecompose the sample covariance matrix, one row per ``component``. Empty for fewer than two vectors."""
    moments = vector_moments(df, vector_column)
    eigenvalues, eigenvectors = (
        eigendecompose(moments.scatter / (moments.n - 1))
        if moments and moments.n > 1
        else ((), ())
    )
    rows = [
        (
            i + 1,
            eigenvalue,
            eigenvalue / sum(eigenvalues) if any(eigenvalues) else None,
            eigenvectors[i].tolist(),
        )
        for i, eigenvalue in enumerate(eigenvalues)
    ]
    schema = "component int, eigenvalue double, explained_share double, eigenvector array<double>"
    return create_local_df(df.sparkSession, rows, schema)


def pca_project(df: DataFrame, vector_column: str, k: int = 2) -> DataFrame:
    """Replace ``vector_column`` with its centred projections ``pca_1`` to ``pca_k`` onto the top principal components."""
    moments = vector_moments(df, vector_column)
    mean, components = (
        (moments.mean, eigendecompose(moments.scatter)[1][:k])
        if moments
        else (None, None)
    )

    def project_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        return list(components @ (to_matrix(batch[vector_column]) - mean).T)

    schema = ", ".join(f"pca_{i + 1} double" for i in range(k))
    return map_batches(df, project_batch, schema, keep=df.drop(vector_column).columns)


def low_rank_approximation(
    df: DataFrame, vector_column: str, rank: int = 1, tolerance: float = 1e-9
) -> DataFrame:
    """Replace ``vector_column`` with its truncated SVD ``approximation`` and the reconstruction ``error``.

    ``singular_value`` is the largest singular value of the whole matrix. As a check on the decomposition, the job
    fails if the full-rank reconstruction of any vector has a relative error greater than ``tolerance``.
    """
    moments = vector_moments(df, vector_column)
    eigenvalues, singular_vectors = (
        eigendecompose(moments.gram) if moments else (np.zeros(1), None)
    )

    def reconstruct_batch(batch: pa.RecordBatch) -> list:
        vectors = to_matrix(batch[vector_column])
        scores = vectors @ singular_vectors.T
        if np.any(
            np.linalg.norm(scores @ singular_vectors - vectors, axis=1)
            > tolerance * np.linalg.norm(vectors, axis=1)
        ):
            raise ArithmeticError(
                "The full set of singular directions does not rebuild the input."
            )
        approximation = scores[:, :rank] @ singular_vectors[:rank]
        return [
            from_matrix(approximation),
            np.linalg.norm(vectors - approximation, axis=1),
        ]

    reconstructed_df = map_batches(
        df,
        reconstruct_batch,
        "approximation array<double>, error double",
        keep=df.drop(vector_column).columns,
    )
    return reconstructed_df.withColumn("singular_value", lit(math.sqrt(eigenvalues[0])))
