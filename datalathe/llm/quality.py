"""Grade text quality by ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed text features produces a score ``s``, and ordered thresholds map it to grades:
the probability of exceeding the ``k``-th threshold is ``sigmoid(s - thresholds[k])``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from datalathe.functions.columns import ColumnLike, as_column
from datalathe.functions.numeric import finite_or_null
from datalathe.llm.fitting import (
    LossEvaluation,
    labelled_sample,
    minimise_lbfgs,
    build_distributed_objective,
)
from datalathe.llm.scanning import WordBatch, extend_hash, make_text_udf
from datalathe.operators.batches import Arrays
from datalathe.runtime import collect_at_most

HASH_BITS = 16
N_FEATURES = 2**HASH_BITS
MAX_GRADES = 100

# Form features (word shape, repetition) generalise better than vocabulary, so scale them up to regularise them less.
_FORM_SCALE = 3.0


def _extract_features(words: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse feature matrix in COO format (rows, columns, values), with one row per text.

    Words and word shapes (case and trailing punctuation) are weighted by the square root of their relative
    frequency in the text. The remaining features are the bucketed text length and the fraction of repeated bigrams.
    """

    def term_frequencies(
        hashes: np.ndarray, bits: int, scale: float = 1.0
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cells, counts = np.unique(
            words.owners << bits | (hashes >> (64 - bits)).view(np.int64),
            return_counts=True,
        )
        return (
            cells >> bits,
            cells % 2**bits,
            scale * np.sqrt(counts / words.counts[cells >> bits]),
        )

    def bucket_feature(
        feature_id: int, buckets: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = extend_hash(extend_hash(buckets.astype(np.uint64), 0), feature_id)
        return (
            np.arange(len(buckets)),
            (hashes >> (64 - HASH_BITS)).view(np.int64),
            values,
        )

    char_classes = words.characters.kinds
    text_offsets = words.characters.bounds
    gap_ends = np.minimum(
        np.append(words.starts, text_offsets[-1])[1:], text_offsets[words.owners + 1]
    )
    shapes = extend_hash(
        words.hash_spans(words.stops, gap_ends),
        char_classes[words.starts] * 8 + char_classes[words.stops - 1],
    )
    bigrams = (
        extend_hash(np.roll(words.hashes, 1), 0)
        * (np.diff(words.owners, prepend=-1) == 0)
        + words.hashes
    )
    distinct_ratio = np.bincount(
        term_frequencies(bigrams, 40)[0], minlength=len(words.counts)
    ) / words.counts.clip(1)
    feature_groups = [
        term_frequencies(words.hashes, HASH_BITS),
        term_frequencies(shapes, HASH_BITS, _FORM_SCALE),
        bucket_feature(1, np.log2(1 + words.counts), np.ones(len(distinct_ratio))),
        bucket_feature(
            2, np.zeros(len(distinct_ratio)), _FORM_SCALE * (1 - distinct_ratio)
        ),
    ]
    rows, columns, values = map(np.concatenate, zip(*feature_groups, strict=True))
    return rows.astype(np.int32), columns.astype(np.uint16), values.astype(np.float32)


def _tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade >= g)`` for each score and grade ``g``, followed by a final column of zeros."""
    return np.exp(
        -np.logaddexp(0, np.r_[-np.inf, thresholds, np.inf] - scores[:, None])
    )


def ordinal_slope(weights: np.ndarray, block: Arrays) -> LossEvaluation:
    """Evaluate the negative log-likelihood and its derivatives on a block of graded texts.

    The loss is infinite unless the thresholds are strictly increasing.
    """
    rows, columns, values, ranks = block
    thresholds = weights[N_FEATURES:]
    if (np.diff(thresholds) <= 0).any():
        return LossEvaluation(np.inf, np.zeros(len(weights)), np.zeros(len(weights)))
    tail_probs = _tail_probabilities(
        np.bincount(rows, values * weights[columns], len(ranks)), thresholds
    )
    prob_at_least, prob_above = (
        tail_probs[np.arange(len(ranks)), ranks + offset] for offset in (0, 1)
    )
    likelihoods = (prob_at_least - prob_above).clip(1e-300)
    lower_pdf = prob_at_least * (1 - prob_at_least)
    upper_pdf = prob_above * (1 - prob_above)

    def sum_by_parameter(
        feature_terms: np.ndarray, lower_terms: np.ndarray, upper_terms: np.ndarray
    ) -> np.ndarray:
        threshold_sums = np.bincount(
            np.r_[ranks, ranks + 1],
            np.r_[lower_terms, upper_terms],
            len(thresholds) + 2,
        )
        return np.r_[
            np.bincount(columns, feature_terms, N_FEATURES), threshold_sums[1:-1]
        ]

    gradient = sum_by_parameter(
        values * ((upper_pdf - lower_pdf) / likelihoods)[rows],
        lower_pdf / likelihoods,
        -upper_pdf / likelihoods,
    )
    return LossEvaluation(
        -np.log(likelihoods).sum(),
        gradient,
        sum_by_parameter(
            values**2 * (lower_pdf + upper_pdf)[rows], lower_pdf, upper_pdf
        ),
    )


@dataclass(frozen=True)
class QualityModel:
    """Ordinal regression model with ascending ``grades``, ``thresholds`` between them and shared ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def grade(self, text: ColumnLike, min_grade: float) -> Column:
        """Return a struct column of ``expected_grade`` and ``tail_probability``, i.e. ``P(grade >= min_grade)``."""

        def grade_batch(texts: pa.Array) -> list[np.ndarray]:
            words = WordBatch(texts)
            rows, columns, values = _extract_features(words)
            tail_probs = _tail_probabilities(
                np.bincount(rows, values * self.weights[columns], len(texts)),
                self.thresholds,
            )
            tail_probs[words.counts == 0, 1:] = 0
            return [
                -np.diff(tail_probs) @ self.grades,
                tail_probs[:, np.searchsorted(self.grades, min_grade)],
            ]

        return make_text_udf(
            grade_batch, "expected_grade double, tail_probability double"
        )(as_column(text))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    grade: str = "grade",
    max_rows: int = 20_000,
    ridge: float = 0.1,
    max_passes: int = 25,
) -> QualityModel:
    """Fit a quality model on the full texts of up to roughly ``max_rows`` ratings, sampled by id hash.

    A document may have several ratings; identical ratings of the same text are deduplicated. Ratings with a null id
    or grade are skipped. If all ratings are equal, the model always predicts that grade; with none, it predicts 0.
    """
    labels_df = ratings.select(
        as_column(id_column).alias("id"), finite_or_null(grade).alias("label")
    )
    sample_df = labelled_sample(
        docs.select(*map(as_column, (id_column, text))).toDF("id", "text"),
        labels_df,
        max_rows,
    )
    grade_counts = sorted(
        collect_at_most(
            sample_df.groupBy("label").count(), MAX_GRADES, "different grades"
        )
    ) or [(0.0, 1)]
    grades, counts = np.array(grade_counts, float).T
    cumulative_counts = counts.cumsum()[:-1]
    weights = np.r_[
        np.zeros(N_FEATURES),
        np.log(cumulative_counts / (counts.sum() - cumulative_counts)),
    ]

    def encode(batch: pa.RecordBatch) -> Arrays:
        return *_extract_features(WordBatch(batch["text"])), np.searchsorted(
            grades, batch["label"].to_numpy()
        )

    if len(grades) > 1:
        penalty = np.r_[
            np.full(N_FEATURES, ridge), np.full(len(cumulative_counts), 1e-3)
        ]
        weights = minimise_lbfgs(
            build_distributed_objective(sample_df, encode, ordinal_slope, penalty),
            weights,
            max_passes,
        )
    return QualityModel(grades, weights[N_FEATURES:], weights[:N_FEATURES])


def grade_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = 0.5,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, ``expected_grade``, ``tail_probability`` and ``selected`` for each input row.

    A text is selected if ``P(grade >= min_grade)`` is at least ``min_probability``. Texts are never truncated,
    and no shuffle is needed. Null texts and texts without words get the lowest grade with probability 1.
    Ids are passed through unchanged, and other columns are ignored.
    Empty input produces an empty result.
    """
    graded_df = docs.select(
        as_column(id_column).alias("id"), model.grade(text, min_grade).alias("graded")
    )
    is_selected = col("graded.tail_probability") >= min_probability
    return graded_df.select(
        col("id").alias(id_column), "graded.*", is_selected.alias("selected")
    )
