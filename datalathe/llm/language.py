"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword. For each bit, a naive Bayes classifier on hashed character n-grams
separates the languages coded +1 from those coded -1 (Ghani, 2000). Prediction uses loss-weighted decoding:
it picks the codeword with the lowest loss, weighting each bit by its accuracy for that language (Escalera,
Pujol and Radeva, 2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from datalathe.functions.columns import ColumnLike, as_column
from datalathe.llm.fitting import bounded_sample
from datalathe.llm.scanning import (
    LETTER,
    MARK,
    CharacterBatch,
    extend_hash,
    split_batches,
    make_text_udf,
)
from datalathe.operators.batches import Arrays, softmax, sum_over_tasks
from datalathe.operators.joins import map_values
from datalathe.runtime import checkpoint, collect_at_most, get_parallelism

UNDETERMINED = "und"
MAX_LANGUAGES = 512
MAX_NGRAM_LENGTH = 4
HASH_BITS = 17

_MAX_EXHAUSTIVE_LANGUAGES = 6
_NUM_RANDOM_CODEBOOKS = 200
_SMOOTHING = 0.05
# Pseudo-count of neutral n-grams added when averaging margins, so that very short texts get low confidence.
_PRIOR_NGRAM_COUNT = 20
_TYPICAL_MARGIN = 4.0
_NGRAM_BATCH_SIZE = 2**16


def build_codebook(n_languages: int, seed: int = 0) -> np.ndarray:
    """Build a matrix with one +1/-1 codeword per language.

    Uses an exhaustive code for a small number of languages, and the best of many random codes otherwise.
    """
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2 - 1
    balanced_code = np.tile(
        np.resize([1.0, -1.0], (n_languages, 1)), math.ceil(10 * math.log2(n_languages))
    )
    rng = np.random.default_rng(seed)
    candidates = (
        rng.permuted(balanced_code, axis=0) for _ in range(_NUM_RANDOM_CODEBOOKS)
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    ).astype(int)


def _hash_ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the hashed character n-grams of each text, collapsing each run of non-letters to one space.

    A text without letters yields an empty array.
    """
    characters = CharacterBatch(texts)
    text_starts = characters.bounds[:-1]
    in_word = characters.kinds >= MARK
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[text_starts] = True
    codes = np.where(in_word, characters.folded, ord(" "))[keep_mask]
    hashes = np.zeros(len(codes) + 1, np.uint64)
    ngrams_by_length = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = extend_hash(hashes[:-1], codes[offset:])
        ngrams_by_length.append((hashes >> (64 - HASH_BITS)).view(np.int64))
    spans = pairwise(
        [0, *np.add.reduceat(keep_mask, text_starts, dtype=np.int64).cumsum()]
    )
    for (start, stop), has_letter in zip(
        spans, np.maximum.reduceat(characters.kinds, text_starts) >= LETTER, strict=True
    ):
        stop = stop if has_letter else start
        yield np.concatenate(
            [
                ngrams[start : max(start, stop - offset)]
                for offset, ngrams in enumerate(ngrams_by_length)
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC language classifier.

    ``weights`` has one column per bit. ``code`` and the per-bit ``reliability`` have one row per language.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each bit classifier's margin for each text, and a mask of the texts that contain a letter."""
        totals = np.zeros((len(texts), self.code.shape[1]))
        counts = np.zeros(len(texts))
        for row, ngrams in enumerate(_hash_ngrams(texts)):
            counts[row] = len(ngrams)
            for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
                ngram_weights = self.weights.take(
                    ngrams[start : start + _NGRAM_BATCH_SIZE], axis=0
                )
                totals[row] += np.ones(len(ngram_weights), np.float32) @ ngram_weights
        return totals / (counts[:, None] + _PRIOR_NGRAM_COUNT), counts > 0

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to language probabilities using the weighted logistic loss against each codeword."""
        pos_weights = self.reliability * (self.code > 0)
        neg_weights = self.reliability * (self.code < 0)
        return softmax(
            -np.logaddexp(0, -margins) @ pos_weights.T
            - np.logaddexp(0, margins) @ neg_weights.T
        )

    def identify(self, text: ColumnLike, min_score_gap: float = 0.5) -> Column:
        """Return a struct of ``lang_pred``, ``score``, ``runner_up`` and ``ambiguous``; see ``identify_languages``."""
        labels = np.array([*self.languages, None, None], object)

        def predict_batch(texts: pa.Array) -> list[np.ndarray]:
            margins, is_known = self.margins(texts)
            probabilities = np.zeros((len(texts), len(labels)))
            if self.languages:
                probabilities[is_known, :-2] = self.decode(margins[is_known])
            best, second = np.argsort(-probabilities, axis=1, kind="stable").T[:2]
            score, runner_up_score = (
                probabilities[np.arange(len(texts)), index] for index in (best, second)
            )
            is_known = score > 0
            ambiguous = ~is_known | (score - runner_up_score < min_score_gap)
            return [
                np.where(is_known, labels[best], UNDETERMINED),
                score,
                np.where(is_known, labels[second], None),
                ambiguous,
            ]

        schema = "lang_pred string, score double, runner_up string, ambiguous boolean"
        return make_text_udf(predict_batch, schema)(as_column(text))


def _fit_bit_classifiers(examples: DataFrame, code: np.ndarray) -> np.ndarray:
    """Compute the log frequency ratio of each n-gram between the positive and negative class of each bit.

    All languages are weighted equally.
    """

    def sum_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        frequencies = np.zeros((len(code), 2**HASH_BITS), np.float32)
        for batch in split_batches(batches):
            rows = zip(
                _hash_ngrams(batch["text"]),
                batch["label"].to_pylist(),
                batch["weight"].to_pylist(),
                strict=True,
            )
            for ngrams, label, weight in rows:
                np.add.at(
                    frequencies[label],
                    ngrams,
                    np.float32(weight / (len(ngrams) + _PRIOR_NGRAM_COUNT)),
                )
        yield [frequencies.T @ (code == sign).astype(np.float32) for sign in (1, -1)]

    n_bytes = 2 * 2**HASH_BITS * code.shape[1] * np.float32().nbytes
    likelihoods = (
        total / total.sum(axis=0).clip(1e-9)
        for total in sum_over_tasks(examples, sum_frequencies, n_bytes)
    )
    log_pos, log_neg = (
        np.log(likelihood + _SMOOTHING / 2**HASH_BITS) for likelihood in likelihoods
    )
    return np.ascontiguousarray(log_pos - log_neg)


def _calibrate_bit_classifiers(
    examples: DataFrame, model: LanguageModel
) -> LanguageModel:
    """Normalize the margins to a common scale and weight each bit by its per-language accuracy."""

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for batch in split_batches(batches):
            labels = batch["label"].to_numpy()
            weights = batch["weight"].to_numpy()
            signed_margins = model.margins(batch["text"])[0] * model.code[labels]
            correct = np.zeros(model.code.shape)
            np.add.at(correct, labels, (signed_margins > 0) * weights[:, None])
            yield correct, weights @ signed_margins / len(model.code)

    accuracy, mean_margin = (
        total.clip(0.01) for total in sum_over_tasks(examples, evaluate_batches)
    )
    reliability = accuracy / accuracy.sum(axis=1, keepdims=True) * model.code.shape[1]
    return replace(
        model,
        weights=model.weights * np.float32(_TYPICAL_MARGIN / mean_margin),
        reliability=reliability,
    )


def fit_language_model(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "lang",
    max_rows: int = 4_000,
) -> LanguageModel:
    """Train a model on the full text of up to roughly ``max_rows`` documents per language, sampled by id hash.

    Rows with a null label or text are skipped, and duplicate rows are not removed. With no training rows, the
    model has no languages and always predicts ``und``.
    """
    rows = docs.select(*map(as_column, (id_column, text, label))).toDF(
        "id", "text", "lang"
    )
    sampled_rows = bounded_sample(
        rows.filter(col("lang").isNotNull()), "id", max_rows, ["lang"]
    )
    sample = checkpoint(
        sampled_rows.filter(col("text").isNotNull()).repartition(get_parallelism(docs))
    )
    doc_counts = dict(
        sorted(
            collect_at_most(sample.groupBy("lang").count(), MAX_LANGUAGES, "languages")
        )
    )
    code = build_codebook(len(doc_counts))
    model = LanguageModel(
        tuple(doc_counts),
        code,
        np.zeros((2**HASH_BITS, 0), np.float32),
        np.ones(code.shape),
    )
    if len(doc_counts) < 2:
        return model
    label_index = map_values(
        "lang", {language: index for index, language in enumerate(doc_counts)}
    )
    examples = sample.select(
        "text",
        label_index.alias("label"),
        (1 / map_values("lang", doc_counts)).alias("weight"),
    )
    return _calibrate_bit_classifiers(
        examples, replace(model, weights=_fit_bit_classifiers(examples, code))
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text: str = "text",
    min_score_gap: float = 0.5,
) -> DataFrame:
    """Predict the language of each row, returning its id, ``lang_pred``, ``score``, ``runner_up`` and ``ambiguous``.

    Texts are never truncated, and no shuffle is needed. ``score`` is the probability of the predicted language.
    A prediction is ambiguous if it beats the runner-up by less than ``min_score_gap``; ties go to the language
    that sorts first. Null texts and texts without letters are labeled ``und``, score 0 and are ambiguous. Ids
    are passed through unchanged and other columns are ignored. Empty input produces empty output.
    """
    predictions = docs.select(
        as_column(id_column).alias("id"),
        model.identify(text, min_score_gap).alias("verdict"),
    )
    return predictions.select(col("id").alias(id_column), "verdict.*")


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_score_gap: float = 0.5,
) -> DataFrame:
    """Drop the rows that ``identify_languages`` flags as ambiguous, preserving all columns."""
    return docs.filter(~model.identify(text, min_score_gap)["ambiguous"])
