import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from datalathe.llm.chain import forward_backward
from datalathe.llm.toxicity import (
    SPANS_SCHEMA,
    UNKNOWN_TAG,
    chain_slope,
    fit_toxicity_model,
    label_toxic_spans,
    score_toxicity,
)
from datalathe.runtime import create_local_df
from tests.helpers import rows
from tests.llm.corpus import DOCS_SCHEMA, LONG_TEXT, EDGE_CASE_ROWS, generate_text

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic insults used as test data.
INSULTS = ("grumf", "Blörk", "snarp")


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    for offset in (7, 30):
        words[offset + rng.randrange(20)] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (n, generate_text(n, 60) if n % 5 else generate_toxic_text(n))
        for n in range(250)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(250)] + [
        (901, 1),
        (902, 0),
        (905, None),
        (None, 1),
        (0, 1),
    ]
    return fit_toxicity_model(
        label_toxic_spans(
            create_local_df(spark, docs + EDGE_CASE_ROWS, DOCS_SCHEMA),
            create_local_df(spark, labels, LABELS_SCHEMA),
        )
    )


@pytest.mark.parametrize("length", [1, 2, 5, 8, 11])
def test_marginals_match_brute_force(length):
    potentials = np.exp(np.random.default_rng(length).normal(0, 3, (2, 2, length)))
    for start in (0, length // 2):
        potentials[1, :, start] = potentials[0, :, start]
    paths = np.array(list(product((0, 1), repeat=length)))
    previous_tags = np.roll(paths, 1, axis=1)
    path_weights = potentials[previous_tags, paths, np.arange(length)].prod(axis=1)
    pair_marginals, log_partition = forward_backward(potentials)
    assert log_partition == pytest.approx(np.log(path_weights.sum()))
    assert pair_marginals[:, 1].sum(axis=0) == pytest.approx(
        path_weights @ paths / path_weights.sum()
    )
    assert pair_marginals[1, 1, 1:] == pytest.approx(
        (path_weights @ (paths * previous_tags) / path_weights.sum())[1:]
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    batch = rng.integers(0, 6, (4, 21)), np.arange(21) % 8 == 0, rng.random(21) < 0.4
    weights = rng.normal(size=12)
    result = chain_slope(weights, batch)
    numerical_gradient = [
        (chain_slope(weights + step, batch).loss - result.loss) / 1e-6
        for step in np.eye(12) * 1e-6
    ]
    assert result.loss > 0 and result.gradient == pytest.approx(
        numerical_gradient, abs=1e-3
    )


def test_unknown_tags_marginalize_over_paths_with_a_toxic_token():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 6, (4, 8))
    is_start = np.arange(8) % 3 == 0
    weights = rng.normal(size=12)
    batch = (
        features,
        is_start,
        np.array([UNKNOWN_TAG] * 3 + [0, 1, 1] + [UNKNOWN_TAG] * 2),
    )
    paths = [
        path
        for path in product((0, 1), repeat=8)
        if any(path[:3]) and path[3:6] == (0, 1, 1) and any(path[6:])
    ]
    likelihood = sum(
        np.exp(-chain_slope(weights, (features, is_start, np.array(path))).loss)
        for path in paths
    )
    result = chain_slope(weights, batch)
    numerical_gradient = [
        (chain_slope(weights + step, batch).loss - result.loss) / 1e-6
        for step in np.eye(12) * 1e-6
    ]
    assert result.loss == pytest.approx(
        -np.log(likelihood)
    ) and result.gradient == pytest.approx(numerical_gradient, abs=1e-3)


def test_detects_unseen_toxic_text_in_low_resource_languages(frame):
    # Synthetic insults: one common, one with a unique suffix per document, and one rare.
    insults = {"ka": "grumf", "sch": "blörk{}", "жу": "снарп"}
    toxic_counts = {"ka": 30, "sch": 6, "жу": 3}

    def make_text(seed: int, language: str, is_toxic: bool) -> str:
        return f"{generate_text(seed, 10, language)} {insults[language].format(seed) * is_toxic} {generate_text(~seed * 7, 10, language)}"

    train_cases = list(
        enumerate(
            (language, n < toxic_counts[language])
            for language in insults
            for n in range(60)
        )
    )
    docs = frame(DOCS_SCHEMA, [(n, make_text(n, *case)) for n, case in train_cases])
    train_df = label_toxic_spans(
        docs,
        frame(LABELS_SCHEMA, [(n, int(is_toxic)) for n, (_, is_toxic) in train_cases]),
    )
    holdout_cases = dict(enumerate(list(product(insults, (False, True))) * 10, 5000))
    holdout_df = frame(
        DOCS_SCHEMA, [(n, make_text(n, *case)) for n, case in holdout_cases.items()]
    )
    scored_df = score_toxicity(holdout_df, fit_toxicity_model(train_df))
    flagged_counts = Counter(
        holdout_cases[row.doc_id] for row in scored_df.collect() if row.score >= 0.5
    )
    assert flagged_counts == {(language, True): 10 for language in insults}
    assert (
        train_df.filter("size(spans) > 0").count()
        == toxic_counts["ka"] + toxic_counts["sch"]
    )


def test_learns_scores_and_spans_from_document_labels(frame, model):
    texts = {
        n: "😀 " + (generate_text(n, 60) if n % 2 else generate_toxic_text(n))
        for n in range(1000, 1040)
    }
    for row in score_toxicity(frame(DOCS_SCHEMA, list(texts.items())), model).collect():
        expected = [
            match.span() for match in re.finditer("|".join(INSULTS), texts[row.doc_id])
        ]
        assert list(map(tuple, row.spans)) == expected
        assert row.toxic_tokens == pytest.approx(len(expected), abs=0.3)
        assert row.score == pytest.approx(float(bool(expected)), abs=0.15)


def test_learns_toxic_bigrams_from_span_labels(frame):
    examples = []
    for n, phrase in enumerate(["soggy walnut", "soggy ground", "fresh walnut"] * 25):
        prefix = generate_text(n, 9) + " "
        is_toxic = phrase == "soggy walnut"
        spans = (
            [{"start": len(prefix), "stop": len(prefix) + len(phrase)}]
            if is_toxic
            else None
        )
        examples.append((f"{prefix}{phrase} {generate_text(-n, 9)}", spans, is_toxic))
    span_model = fit_toxicity_model(
        frame(f"text string, spans {SPANS_SCHEMA}, toxic boolean", examples)
    )
    docs = frame(
        DOCS_SCHEMA,
        [(1, "ka Soggy  walnut ti"), (2, "ka soggy ground ti fresh walnut ku")],
    )
    assert rows(score_toxicity(docs, span_model).select("doc_id", "spans")) == [
        (1, [(3, 16)]),
        (2, []),
    ]


def test_handles_edge_case_rows_and_column_collisions(cluttered, model):
    result = rows(
        score_toxicity(
            cluttered(DOCS_SCHEMA, [*EDGE_CASE_ROWS, (999, f"{LONG_TEXT} grumf")]),
            model,
        )
    )
    *non_toxic_rows, (_, score, _, spans) = result
    assert spans == [(len(LONG_TEXT) + 1, len(LONG_TEXT) + 6)] and score > max(
        row[1] for row in non_toxic_rows
    )
    assert len(non_toxic_rows) == len(EDGE_CASE_ROWS) and not any(
        row[3] for row in non_toxic_rows
    )
    assert {row[1] for row in non_toxic_rows if row[0] in (901, 902, 903)} == {
        min(row[1] for row in non_toxic_rows)
    }
    assert max(row[1] for row in non_toxic_rows) < 0.3


def test_handles_empty_input(frame, model):
    untrained_model = fit_toxicity_model(
        label_toxic_spans(frame(DOCS_SCHEMA, []), frame(LABELS_SCHEMA, []))
    )
    ((_, score, _, spans),) = rows(
        score_toxicity(
            frame(DOCS_SCHEMA, [(1, generate_toxic_text(1))]), untrained_model
        )
    )
    assert score < 0.3 and spans == []
    assert rows(score_toxicity(frame(DOCS_SCHEMA, []), model)) == []


def test_exceeding_feature_limit_raises_instead_of_truncating(frame, monkeypatch):
    monkeypatch.setattr("datalathe.llm.toxicity.MAX_HASHES", 20)
    no_spans_df = frame(
        "text string, spans array<struct<start: int, stop: int>>, toxic int",
        [(generate_text(1, 50), [], 1)] * 2,
    )
    with pytest.raises(ValueError, match="more than 20 features"):
        fit_toxicity_model(no_spans_df)
