"""Tag toxic spans with a linear-chain conditional random field (CRF), and score documents from its marginals.

Each token is tagged clean or toxic. Its potential depends on the word, its prefix, the two neighbouring
words and the previous tag. The CRF is trained on texts with labelled spans. If only document-level labels are
available, derive the spans first with ``label_toxic_spans``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, size, when

from datalathe.functions.columns import ColumnLike, as_column
from datalathe.llm.chain import forward_backward
from datalathe.llm.fitting import (
    LossEvaluation,
    labelled_sample,
    minimise_lbfgs,
    build_distributed_objective,
)
from datalathe.llm.scanning import WordBatch, extend_hash, split_batches, make_text_udf
from datalathe.operators.batches import Arrays, from_matrix
from datalathe.runtime import checkpoint, create_local_df

# Marker and feature hashes are sent to every task. The cap on labelled rows keeps them well below this limit.
MAX_HASHES = 2_000_000
SPANS_SCHEMA = "array<struct<start: int, stop: int>>"
UNKNOWN_TAG = -1

_PREFIX_CHARS = 5
# Weight vector layout: toxic-token prior, transition matrix (from clean, toxic or start of text), feature weights.
_PRIOR = 0
_TRANSITIONS = slice(1, 7)
_FEATURES = slice(7, None)
_NO_TOKEN = 2
_RARE_LOG_ODDS = -7.0
_L2_PENALTY = 0.05
_MARKER_PRECISION = 0.9
_MIN_EVIDENCE = 6.0
_EXPLAINED_AWAY_THRESHOLD = 0.2
_EPSILON = 1e-100


def _lookup_indices(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in the sorted ``keys``, or ``len(keys)`` if it is missing."""
    occupied_buckets = np.zeros(2**20, bool)
    occupied_buckets[keys >> 44] = True
    candidates = np.flatnonzero(occupied_buckets.take((hashes >> 44).view(np.int64)))
    positions = np.searchsorted(keys, hashes.ravel()[candidates]).clip(
        max=len(keys) - 1
    )
    indices = np.full(hashes.size, len(keys), np.int32)
    indices[candidates] = np.where(
        keys[positions] == hashes.ravel()[candidates], positions, len(keys)
    )
    return indices.reshape(hashes.shape)


def _first_token_mask(words: WordBatch) -> np.ndarray:
    return np.diff(words.owners, prepend=-1) != 0


def _extract_features(words: WordBatch) -> np.ndarray:
    """Return a matrix of feature hashes with one row per feature type and one column per token."""
    is_first = _first_token_mask(words)
    prefixes = words.hash_spans(
        words.starts, np.minimum(words.stops, words.starts + _PREFIX_CHARS)
    )
    prev_words = np.roll(words.hashes, 1) * ~is_first
    next_words = np.roll(words.hashes * ~is_first, -1)
    return np.stack(
        [
            extend_hash(hashes, feature_id)
            for feature_id, hashes in enumerate(
                [words.hashes, prefixes, prev_words, next_words]
            )
        ]
    )


def _word_form_features(words: WordBatch) -> np.ndarray:
    """Return the context-independent features of each token: the word and its prefix."""
    return _extract_features(words)[:2]


def _tags_to_spans(words: WordBatch, is_tagged: np.ndarray) -> pa.ListArray:
    """Return the character offsets of each run of tagged tokens, grouped by text."""
    is_continuation = is_tagged & np.roll(is_tagged, 1) & ~_first_token_mask(words)
    start_tokens = np.flatnonzero(is_tagged & ~is_continuation)
    end_tokens = np.flatnonzero(is_tagged & ~np.roll(is_continuation, -1))
    text_starts = words.characters.bounds[words.owners[start_tokens]] + 1
    offsets = [
        (positions - text_starts).astype(np.int32)
        for positions in (words.starts[start_tokens], words.stops[end_tokens])
    ]
    spans = pa.StructArray.from_arrays(offsets, ["start", "stop"])
    return pa.ListArray.from_arrays(
        np.searchsorted(start_tokens, words.bounds).astype(np.int32), spans
    )


def _spans_to_tags(words: WordBatch, spans: pa.ListArray) -> np.ndarray:
    """Return a boolean mask of the tokens that overlap a span of their text."""
    in_span = np.zeros(words.characters.bounds[-1], bool)
    text_offsets = words.characters.bounds
    for row, row_spans in enumerate(spans.to_pylist()):
        for span in filter(None, row_spans or ()):
            in_span[text_offsets[row] + 1 : text_offsets[row + 1]][
                max(span["start"] or 0, 0) : max(span["stop"] or 0, 0)
            ] = True
    prefix_sums = in_span.cumsum()
    return prefix_sums[words.stops - 1] > prefix_sums[words.starts - 1]


def _observed_tags(words: WordBatch, batch: pa.RecordBatch) -> np.ndarray:
    """Tag tokens 1 inside a span and 0 outside, or ``UNKNOWN_TAG`` throughout a toxic text with no tagged token."""
    tags = _spans_to_tags(words, batch["spans"])
    is_toxic = (
        batch["toxic"].cast(pa.bool_()).fill_null(False).to_numpy(zero_copy_only=False)
    )
    is_untagged_toxic = is_toxic & (np.bincount(words.owners, tags, len(is_toxic)) == 0)
    return np.where(is_untagged_toxic[words.owners], UNKNOWN_TAG, tags).astype(np.int8)


def _compute_marginals(
    weights: np.ndarray, features: np.ndarray, is_first: np.ndarray
) -> tuple[np.ndarray, float]:
    scores = weights[_PRIOR] + np.append(weights[_FEATURES], 0).take(features).sum(
        axis=0
    )
    transitions = np.exp(weights[_TRANSITIONS].reshape(3, 2, 1))
    potentials = np.where(is_first, transitions[_NO_TOKEN], transitions[:_NO_TOKEN])
    potentials[:, 1] *= np.exp(scores)
    return forward_backward(potentials)


def _expected_feature_counts(
    marginals: np.ndarray, features: np.ndarray, is_first: np.ndarray, n_weights: int
) -> np.ndarray:
    """Return the expected count for each weight, given the pairwise tag marginals at each token."""
    toxic_probs = marginals[:, 1].sum(axis=0)
    initial_counts = marginals[..., is_first].sum(axis=-1)
    transition_counts = np.vstack(
        [marginals.sum(axis=-1) - initial_counts, initial_counts.sum(axis=0)]
    )
    feature_counts = sum(
        np.bincount(row, toxic_probs, n_weights - _FEATURES.start + 1)
        for row in features
    )
    return np.concatenate(
        [[toxic_probs.sum()], transition_counts.ravel(), feature_counts[:-1]]
    )


def chain_slope(weights: np.ndarray, block: Arrays) -> LossEvaluation:
    """Evaluate the negative log-likelihood of a block of tagged texts; the gradient is expected minus observed counts.

    A text tagged ``UNKNOWN_TAG`` is only known to contain some toxic token, so its likelihood marginalises over
    every tag sequence except the all-clean one.
    """
    features, is_first, tags = block
    marginals, log_partition = _compute_marginals(weights, features, is_first)
    states = np.stack([tags <= 0, tags > 0])
    observed_pairs = (np.roll(states, 1, axis=1)[:, None] & states).astype(float)
    observed, expected, variance = (
        _expected_feature_counts(p, features, is_first, len(weights))
        for p in (observed_pairs, marginals, marginals - marginals**2)
    )
    loss = log_partition - weights @ observed
    if (is_unknown := tags == UNKNOWN_TAG).any():
        unknown_marginals = marginals[..., is_unknown]
        text_indices = is_first[is_unknown].cumsum() - 1
        log_prob_clean = -np.bincount(
            text_indices,
            np.log1p(unknown_marginals[0, 1] / unknown_marginals[0, 0].clip(_EPSILON)),
        ).clip(_EPSILON)
        log_odds = log_prob_clean - np.log(-np.expm1(log_prob_clean))
        correction = (unknown_marginals - observed_pairs[..., is_unknown]) * (
            1 + np.exp(log_odds)
        )[text_indices]
        observed = observed + _expected_feature_counts(
            correction, features[:, is_unknown], is_first[is_unknown], len(weights)
        )
        loss += log_odds.sum()
    return LossEvaluation(
        loss, expected - observed, variance + np.abs(expected - observed) / 4
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted CRF: sorted feature hashes, weights and the logistic calibration (``scale``) from evidence to score."""

    features: np.ndarray
    weights: np.ndarray
    scale: tuple[float, ...] = (0.0, 0.0, 0.0)

    def tag(self, text: ColumnLike) -> Column:
        """Return a struct column of ``score``, ``toxic_tokens``, ``spans`` and the ``evidence`` behind the score.

        The evidence is the maximum token marginal and the square root of the mean marginal. Neither increases
        just because a clean text is longer.
        """

        def tag_batch(texts: pa.Array) -> list:
            words = WordBatch(texts)
            marginals, _ = _compute_marginals(
                self.weights,
                _lookup_indices(self.features, _extract_features(words)),
                _first_token_mask(words),
            )
            toxic_probs = marginals[:, 1].sum(axis=0)
            expected_counts = np.bincount(words.owners, toxic_probs, len(texts))
            max_probs = np.zeros(len(texts))
            np.maximum.at(max_probs, words.owners, toxic_probs)
            evidence = np.column_stack(
                [max_probs, np.sqrt(expected_counts / words.counts.clip(1))]
            )
            logits = self.scale[0] + evidence @ self.scale[1:]
            return [
                np.exp(-np.logaddexp(0, -logits)),
                expected_counts,
                _tags_to_spans(words, toxic_probs >= 0.5),
                from_matrix(evidence),
            ]

        schema = f"score double, toxic_tokens double, spans {SPANS_SCHEMA}, evidence array<double>"
        return make_text_udf(tag_batch, schema)(as_column(text))


def _collect_sorted_by_hash(
    df: DataFrame, description: str
) -> tuple[np.ndarray, np.ndarray]:
    """Collect ``(hash, value)`` rows as arrays sorted by hash. Raises above ``MAX_HASHES`` rather than truncating."""
    table = df.limit(MAX_HASHES + 1).toArrow()
    if table.num_rows > MAX_HASHES:
        raise ValueError(
            f"The labelled texts have more than {MAX_HASHES:,} {description}; lower the bound on their rows."
        )
    hashes = table[0].to_numpy().view(np.uint64)
    return np.sort(hashes), table[1].to_numpy()[hashes.argsort()]


def label_toxic_spans(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_rows: int = 8_000,
) -> DataFrame:
    """Derive ``(text, spans, toxic)`` for up to roughly ``max_rows`` documents labelled toxic (1) or clean (0).

    A word or prefix is a marker if the labels of the documents containing it are far more likely under the
    hypothesis that it makes a document toxic than under the base rate. A toxic document's spans are its words that
    match a marker, except those explained away by a much stronger one. Prefixes also match harmless words, so they
    are used only in documents with no whole-word marker. Texts are deduplicated, and rows with a null id or label
    are skipped.
    """
    labels_df = labels.select(
        as_column(id_column).alias("id"),
        as_column(label).cast("boolean").alias("label"),
    )
    sample_df = labelled_sample(
        docs.select(*map(as_column, (id_column, text))).toDF("id", "text"),
        labels_df,
        max_rows,
    )

    def extract_distinct_forms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = WordBatch(batch["text"])
            forms = _word_form_features(words)
            hashes = forms.ravel()
            text_indices = np.tile(words.owners, len(forms))
            unique_indices = np.unique(
                extend_hash(hashes, text_indices.astype(np.uint64)), return_index=True
            )[1]
            yield pa.record_batch(
                {
                    "hash": hashes[unique_indices].view(np.int64),
                    "label": batch["label"].take(text_indices[unique_indices]),
                }
            )

    toxic_count = count_if("label")
    clean_count = count_if(~col("label"))
    base_rate = sample_df.agg(
        (toxic_count + 1) / (toxic_count + clean_count + 2)
    ).first()[0]
    precision = max(_MARKER_PRECISION, (1 + base_rate) / 2)
    log_likelihood_ratio = toxic_count * math.log(
        precision / base_rate
    ) + clean_count * math.log((1 - precision) / (1 - base_rate))
    occurrences_df = sample_df.mapInArrow(
        extract_distinct_forms, "hash long, label boolean"
    )
    strengths_df = occurrences_df.groupBy("hash").agg(
        log_likelihood_ratio.alias("strength")
    )
    markers, strengths = _collect_sorted_by_hash(
        strengths_df.filter(col("strength") >= _MIN_EVIDENCE), "markers"
    )

    def find_marker_spans(texts: pa.Array) -> list[pa.Array]:
        words = WordBatch(texts)
        max_strength = np.zeros(len(texts))
        word_strength, prefix_strength = np.append(strengths, 0)[
            _lookup_indices(markers, _word_form_features(words))
        ]
        has_word_marker = np.bincount(words.owners, word_strength, len(texts)) > 0
        strength = np.where(
            has_word_marker[words.owners], word_strength, prefix_strength
        )
        np.maximum.at(max_strength, words.owners, strength)
        return [
            _tags_to_spans(
                words, strength > _EXPLAINED_AWAY_THRESHOLD * max_strength[words.owners]
            )
        ]

    spans = make_text_udf(find_marker_spans, f"spans {SPANS_SCHEMA}")(
        when(col("label"), col("text"))
    )["spans"]
    return sample_df.select("text", spans.alias("spans"), col("label").alias("toxic"))


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit a logistic regression from evidence to document labels. Two synthetic examples anchor the extremes."""
    anchor_rows = [([0.0, 0.0], 0), ([1.0, 1.0], 1)]
    evidence_df = examples.dropna(subset="toxic").select(
        model.tag("text")["evidence"], col("toxic").cast("int")
    )
    train_df = create_local_df(
        examples.sparkSession, anchor_rows, "evidence array<double>, label int"
    ).union(evidence_df)
    train_df = checkpoint(
        train_df.select(array_to_vector("evidence").alias("features"), "label")
    )
    calibrator = LogisticRegression(regParam=1e-3, maxIter=15, tol=1e-3).fit(train_df)
    return replace(
        model, scale=(calibrator.intercept, *calibrator.coefficients.toArray().clip(0))
    )


def fit_toxicity_model(examples: DataFrame, max_passes: int = 25) -> ToxicityModel:
    """Fit the CRF on all ``(text, spans, toxic)`` rows; a token is toxic if it overlaps one of its text's spans.

    A toxic text without spans is assumed to contain a toxic token at an unknown position. The model keeps every
    feature that occurs at least twice on toxic tokens or in such texts. Null texts and spans are treated as empty.
    If there are no toxic texts or tokens, the model tags nothing.
    """
    examples = checkpoint(examples.select("text", "spans", "toxic"))

    def extract_toxic_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = WordBatch(batch["text"])
            hashes = _extract_features(words)[:, _observed_tags(words, batch) != 0]
            yield pa.record_batch({"hash": hashes.ravel().view(np.int64)})

    toxic_df = examples.filter((size("spans") > 0) | col("toxic").cast("boolean"))
    feature_counts_df = (
        toxic_df.mapInArrow(extract_toxic_features, "hash long").groupBy("hash").count()
    )
    features, _ = _collect_sorted_by_hash(
        feature_counts_df.filter(col("count") > 1), "features"
    )

    def encode(batch: pa.RecordBatch) -> Arrays:
        words = WordBatch(batch["text"])
        return (
            _lookup_indices(features, _extract_features(words)),
            _first_token_mask(words),
            _observed_tags(words, batch),
        )

    weights = np.zeros(_FEATURES.start + len(features))
    weights[_PRIOR] = _RARE_LOG_ODDS
    if len(features):
        objective = build_distributed_objective(
            examples, encode, chain_slope, np.full(len(weights), _L2_PENALTY)
        )
        weights = minimise_lbfgs(objective, weights, max_passes)
    return _calibrate(ToxicityModel(features, weights), examples)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the id, ``score`` (0 to 1), expected number of ``toxic_tokens`` and ``spans`` for each input row.

    Spans are runs of tokens with a toxic probability of at least 0.5, given as zero-based, end-exclusive character
    offsets. Each text is tagged as a single sequence regardless of length, and no shuffle is needed. Null texts and
    texts without words get no spans and the lowest score. Ids are passed through unchanged, and other columns are
    ignored. Empty input produces an empty result.
    """
    tagged_df = docs.select(
        as_column(id_column).alias("id"), model.tag(text).alias("tags")
    )
    return tagged_df.select(
        col("id").alias(id_column), "tags.score", "tags.toxic_tokens", "tags.spans"
    )
