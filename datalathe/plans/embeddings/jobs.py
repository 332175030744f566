"""Analyse and search the stored embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from datalathe.functions.tensors import is_finite_vector
from datalathe.operators.descent import approximate_neighbours
from datalathe.operators.linalg import covariance_eigenpairs, low_rank_approximation
from datalathe.operators.neighbours import knn_self_join
from datalathe.sources.readers import read_table

DIMENSIONS = 64


def _read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector("embedding", DIMENSIONS)
    )


def embedding_covariance_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the principal components of the embeddings and their variances, largest first."""
    return covariance_eigenpairs(_read_vectors(spark, data_dir), "embedding")


def embedding_low_rank(spark: SparkSession, data_dir: str, rank: int = 1) -> DataFrame:
    """Reconstruct each embedding from the top ``rank`` singular vectors and report the reconstruction error."""
    return low_rank_approximation(_read_vectors(spark, data_dir), "embedding", rank)


def vector_nearest_exact(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of each embedding by squared Euclidean distance."""
    return knn_self_join(_read_vectors(spark, data_dir), "vec_id", "embedding", k)


def vector_nearest_approx(
    spark: SparkSession, data_dir: str, k: int = 2, recall: float = 0.9, seed: int = 42
) -> DataFrame:
    """Find each embedding's approximate nearest neighbours by refining a k-NN graph to the target ``recall``."""
    return approximate_neighbours(
        _read_vectors(spark, data_dir), "vec_id", "embedding", k, recall, seed
    )
