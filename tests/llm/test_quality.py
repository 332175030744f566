import numpy as np
import pytest

from datalathe.llm.fitting import LossEvaluation, minimise_lbfgs
from datalathe.llm.quality import (
    N_FEATURES,
    QualityModel,
    fit_quality_model,
    grade_quality,
    ordinal_slope,
)
from datalathe.runtime import create_local_df
from tests.helpers import rows
from tests.llm.corpus import DOCS_SCHEMA, LONG_TEXT, EDGE_CASE_ROWS, generate_text

RATINGS_SCHEMA = "doc_id long, grade double"
# Number of words to corrupt out of every eight. Lower grades get more corruption.
CORRUPTION_BY_GRADE = {1.0: 8, 2.0: 4, 4.0: 1, 5.0: 0}


def corrupt_text(text: str, grade: float) -> str:
    return " ".join(
        f"{word}$$" if pos % 8 < CORRUPTION_BY_GRADE[grade] else word
        for pos, word in enumerate(text.split())
    )


@pytest.fixture(scope="module")
def model(spark):
    ratings = list(enumerate(list(CORRUPTION_BY_GRADE) * 60))
    docs = [(n, corrupt_text(generate_text(n, 30 + n), grade)) for n, grade in ratings]
    edge_case_ratings = [
        (901, 1.0),
        (902, None),
        (903, float("nan")),
        (None, 3.0),
        ratings[0],
    ]
    return fit_quality_model(
        create_local_df(spark, docs + EDGE_CASE_ROWS, DOCS_SCHEMA),
        create_local_df(spark, ratings + edge_case_ratings, RATINGS_SCHEMA),
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    block = (
        rng.integers(0, 9, 40),
        rng.integers(0, 5, 40),
        rng.random(40),
        rng.integers(0, 4, 9),
    )
    weights = np.r_[rng.normal(size=N_FEATURES), -1, 0.5, 1]
    baseline = ordinal_slope(weights, block)
    for i in (0, 4, -3, -2, -1):
        perturbed = weights.copy()
        perturbed[i] += 1e-6
        assert baseline.gradient[i] == pytest.approx(
            (ordinal_slope(perturbed, block).loss - baseline.loss) / 1e-6, abs=1e-3
        )
    assert ordinal_slope(np.r_[weights[:-1], 0.5], block).loss == np.inf


def test_loss_matches_reference_negative_log_likelihood():
    rng = np.random.default_rng(1)
    features = rng.random((9, 5))
    labels = rng.integers(0, 4, 9)
    weights = rng.normal(size=N_FEATURES)
    thresholds, (doc_indices, feature_indices) = np.array(
        [-np.inf, -1, 0.5, 1, np.inf]
    ), np.nonzero(features)
    likelihoods = [
        np.diff(1 / (1 + np.exp(row @ weights[:5] - thresholds)))[labels[i]]
        for i, row in enumerate(features)
    ]
    result = ordinal_slope(
        np.r_[weights, thresholds[1:-1]],
        (doc_indices, feature_indices, features.ravel(), labels),
    )
    assert result.loss == pytest.approx(-np.log(likelihoods).sum())


def test_lbfgs_converges_on_ill_conditioned_quadratic():
    design_matrix = np.random.default_rng(0).normal(size=(12, 6)) * 10.0 ** np.arange(6)
    hessian = design_matrix.T @ design_matrix
    optimum = np.arange(6.0)

    def objective(weights):
        return LossEvaluation(
            1 + (weights - optimum) @ hessian @ (weights - optimum) / 2,
            hessian @ (weights - optimum),
            hessian.diagonal(),
        )

    assert minimise_lbfgs(objective, np.zeros(6), 80, 1e-12) == pytest.approx(
        optimum, abs=1e-3
    )


def test_computes_expected_grade_and_tail_probability_from_thresholds(frame):
    zero_weight_model = QualityModel(
        np.array([0.0, 1.0, 10.0]), np.log([1 / 3, 3]), np.zeros(N_FEATURES)
    )
    ((_, expected_grade, tail_probability, selected),) = rows(
        grade_quality(frame(DOCS_SCHEMA, [(1, "text")]), zero_weight_model, min_grade=2)
    )
    assert (expected_grade, tail_probability, selected) == (
        pytest.approx(0.5 * 1 + 0.25 * 10),
        pytest.approx(0.25),
        False,
    )


def test_predicts_grades_for_unseen_texts(frame, model):
    assert (
        model.grades.tolist() == list(CORRUPTION_BY_GRADE)
        and (np.diff(model.thresholds) > 0).all()
    )
    true_grades = list(CORRUPTION_BY_GRADE) * 10
    docs = frame(
        DOCS_SCHEMA,
        [
            (n, corrupt_text(generate_text(1000 + n, 150), grade))
            for n, grade in enumerate(true_grades)
        ],
    )
    _, predicted_grades, _, selected = zip(
        *rows(grade_quality(docs, model, min_grade=4)), strict=True
    )
    assert np.abs(np.subtract(predicted_grades, true_grades)).mean() < 0.3
    assert list(selected) == [grade >= 4 for grade in true_grades]


def test_handles_edge_cases_and_column_collisions(cluttered, model):
    text_with_corrupt_suffix = (
        f"{generate_text(1, 2000)} {corrupt_text(LONG_TEXT, 1.0)}"
    )
    result = rows(
        grade_quality(
            cluttered(DOCS_SCHEMA, [*EDGE_CASE_ROWS, (999, text_with_corrupt_suffix)]),
            model,
            min_grade=4,
        )
    )
    assert result[2:5] == [(n, 1.0, 0.0, False) for n in (901, 902, 903)]
    assert [row[0] for row in result if row[3]] == [None, None, 904, 905, 905]


def test_handles_single_grade_and_empty_input(frame, model):
    docs = frame(DOCS_SCHEMA, [(1, "some text"), (2, "more text")])
    for ratings, expected in (
        ([], (0.0, 0.0, False)),
        ([(1, 3.0), (2, 3.0)], (3.0, 1.0, True)),
    ):
        fitted_model = fit_quality_model(docs, frame(RATINGS_SCHEMA, ratings))
        assert rows(grade_quality(docs, fitted_model, min_grade=1)) == [
            (1, *expected),
            (2, *expected),
        ]
    assert rows(grade_quality(frame(DOCS_SCHEMA, []), model, min_grade=1)) == []
