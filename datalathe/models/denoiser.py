"""A linear denoising autoencoder, fitted in closed form from two passes of cross-product sums."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from datalathe.operators.batches import (
    from_matrix,
    map_batches,
    sum_over_batches,
    to_matrix,
)
from datalathe.operators.linalg import eigendecompose, vector_moments

LATENT_DIM = 64
RIDGE_PENALTY = 4.0


def _encode(noisy_images: np.ndarray, encoder: np.ndarray) -> np.ndarray:
    return np.column_stack([noisy_images @ encoder.T, np.ones(len(noisy_images))])


@dataclass(frozen=True)
class Denoiser:
    """``encoder`` maps an image to a latent vector; ``decoder`` maps that vector and a bias term back to an image."""

    encoder: np.ndarray
    decoder: np.ndarray
    mean_image: np.ndarray


def fit_denoiser(
    pairs_df: DataFrame,
    noisy_column: str,
    clean_column: str,
    latent_dim: int = LATENT_DIM,
    ridge_penalty: float = RIDGE_PENALTY,
) -> Denoiser:
    """Fit the encoder by PCA on the clean images, and the decoder by ridge regression on the encoded noisy images.

    The penalty keeps the decoder from overfitting to noise on small datasets, and its effect shrinks with more data.
    """
    moments = vector_moments(pairs_df, clean_column)
    if moments is None:
        raise ValueError("There are no images to learn from.")
    encoder = eigendecompose(moments.scatter)[1][:latent_dim]

    def compute_normal_equations(batch: pa.RecordBatch) -> list[np.ndarray]:
        latents = _encode(to_matrix(batch[noisy_column]), encoder)
        return [latents.T @ latents, latents.T @ to_matrix(batch[clean_column])]

    gram, cross_products = sum_over_batches(
        pairs_df.select(noisy_column, clean_column), compute_normal_equations
    )
    decoder = np.linalg.solve(
        gram + np.diag([ridge_penalty] * len(encoder) + [0]), cross_products
    )
    return Denoiser(encoder, decoder, moments.mean)


def denoise(df: DataFrame, model: Denoiser, noisy_column: str) -> DataFrame:
    """Add a ``denoised`` column containing the reconstructed image, clipped to [0, 1]."""

    def denoise_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        reconstructed = (
            _encode(to_matrix(batch[noisy_column]), model.encoder) @ model.decoder
        )
        return [from_matrix(reconstructed.clip(0, 1).astype(np.float32))]

    return map_batches(df, denoise_batch, "denoised array<float>", keep=df.columns)
