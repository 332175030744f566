import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from datalathe.operators import drift, linalg, metrics, probability, significance
from tests import brute_force
from tests.helpers import INF, NAN, rows, values


def test_t_test_alternatives_and_degenerate_groups(frame):
    df = frame(
        "key string, x double",
        [("a", x) for x in (1.0, 2.0, 6.0)] + [("equal", 0.1)] * 3 + [("one", 2.0)],
    )
    two_sided, greater = (
        rows(significance.t_test(df, "x", 1.0, ["key"], alternative))
        for alternative in ("two-sided", "greater")
    )
    statistic = 2 / math.sqrt(7 / 3)
    assert two_sided[0][4:6] == pytest.approx(
        (statistic, 1 - statistic / math.sqrt(2 + statistic**2))
    )
    assert greater[0][5] == pytest.approx(two_sided[0][5] / 2)
    assert [row[3:] for row in two_sided[1:]] == [(0.0, None, None, None), (None,) * 4]


def test_pearson_test_handles_perfect_correlation_and_too_few_rows(frame):
    df = frame(
        "key int, x int, y int",
        [(1, x, -2 * x) for x in range(5)] + [(2, 1, 1), (2, 2, 3), (2, None, 4)],
    )
    linear_group, small_group = rows(significance.pearson_test(df, "x", "y", ["key"]))
    assert linear_group == pytest.approx((1, 5, -1, 0), abs=1e-12) and small_group == (
        2,
        2,
        None,
        None,
    )


def test_ks_statistic_against_known_distribution(frame, any_size):
    sample = np.sort(np.random.default_rng(0).normal(size=200).round(1))
    cdf = np.array([math.erfc(-x / math.sqrt(2)) / 2 for x in sample])
    expected = max(
        (np.arange(1, 201) / 200 - cdf).max(), (cdf - np.arange(200) / 200).max()
    )
    actual = significance.ks_normal(
        frame("x double", sample.tolist()), "x", mean=0, std=1
    ).first()
    assert actual.d_stat == pytest.approx(expected) and actual.looks_normal


def test_adf_distinguishes_random_walk_from_first_differences(frame):
    series = {
        "walk": np.random.default_rng(0).normal(size=300).cumsum(),
        "flat": np.ones(30),
        "short": np.arange(29.0),
    }
    days = [dt.date(2020, 1, 1) + dt.timedelta(2 * i) for i in range(300)]
    df = frame(
        "key string, day date, x double",
        [(k, days[i], x) for k in series for i, x in enumerate(series[k])],
    )
    actual = {
        (row.key, row.form): row
        for row in significance.adf_test(df, "x", "day", ["key"]).collect()
    }
    assert {key: row.stationary for key, row in actual.items()} == {
        ("walk", "level"): False,
        ("walk", "difference"): True,
        ("flat", "level"): None,
    }
    assert actual["walk", "level"][3:5] == pytest.approx(
        brute_force.dickey_fuller(series["walk"])
    )


def test_psi_keeps_empty_bins_and_counts_out_of_range_values(frame, any_size):
    expected = np.array([0.0] * 50 + list(range(51)))
    actual = np.array([-5.0, 0, 0, 20, 50, 50, 99])
    edges = np.sort(expected)[::10]
    e, a = (
        np.histogram(sample, edges)[0] / len(sample) + 1e-10
        for sample in (expected, actual)
    )
    result = drift.psi(
        frame("x double", expected.tolist()), frame("x double", actual.tolist()), "x"
    ).first()
    assert tuple(result) == (101, 7, 2, pytest.approx((a - e) @ np.log(a / e)), "major")


def test_draw_probabilities_without_replacement_across_blocks(frame):
    population_df = frame(
        "colour string", ["red"] * 4 + ["blue"] * 3 + ["green"] * 3 + [None]
    )
    outcomes = {
        row[:2]: row
        for row in probability.draw_probabilities(
            population_df, "colour", block_size=1
        ).collect()
    }
    assert len(outcomes) == 9 and sum(
        row.p_joint for row in outcomes.values()
    ) == pytest.approx(1)
    assert outcomes["red", "blue"][4:] == (
        pytest.approx(1 / 3),
        pytest.approx(2 / 15),
        False,
    )
    assert (
        probability.draw_probabilities(
            frame("colour string", ["red"]), "colour"
        ).count()
        == 0
    )


def test_bayes_posterior(frame):
    df = frame("prior double, a double, b double", [(0.3, 0.8, 0.05), (0.3, 0.0, 0.0)])
    assert values(df, probability.bayes_posterior("prior", "a", "b")) == [
        pytest.approx(0.24 / 0.275),
        None,
    ]


def test_expected_frequencies_of_constant_series(frame):
    df = frame("key int, x long", [(1, 0), (1, 0), (1, -3), (2, 4)])
    zeros, fours = rows(probability.expected_frequencies(df, "x", ["key"]))
    assert zeros == (1, 0, 2, 2.0, None, None) and fours[4:] == (1.0, None)


def test_tiled_matrix_product(frame):
    rng = np.random.default_rng(0)
    a, b = (
        rng.integers(1, 9, shape) * (rng.random(shape) < 0.3)
        for shape in ((13, 9), (9, 11))
    )
    a[:, 0] = 1
    left, right = (
        [(*map(int, idx), float(m[*idx])) for idx in np.argwhere(m)] for m in (a, b)
    )
    actual = linalg.matmul(
        frame("i int, j int, v double", left),
        frame("i int, j int, v double", right),
        tile_side=4,
    )
    term_counts = np.sign(a) @ np.sign(b)
    assert rows(actual) == [
        (i, j, (a @ b)[i, j], term_counts[i, j]) for i, j in np.argwhere(term_counts)
    ]


def test_vector_moments_are_numerically_stable_with_large_offset(frame):
    points = np.random.default_rng(0).normal(size=(50, 3)) + 1e8
    moments = linalg.vector_moments(frame("v array<double>", points.tolist()), "v")
    np.testing.assert_allclose(moments.scatter / 49, np.cov(points.T), atol=1e-7)


def test_regression_metrics(frame):
    records = [
        (1, 0.0, 0.0),
        (1, 2.0, 1.0),
        (1, 4.0, 6.0),
        (1, 9.0, None),
        (2, 1.0, 3.0),
    ]
    df = frame("key int, a double, f double", records)
    multi_row_group, single_row_group = rows(
        metrics.regression_metrics(df, "a", "f", ["key"])
    )
    assert multi_row_group == pytest.approx(
        (1, 3, 1, 5 / 3, math.sqrt(5 / 3), 3 / 8, -0.25, 100 * (2 / 3 + 0.4) / 3)
    )
    assert single_row_group[5:7] == (None, None)


def test_classification_scores_treat_undefined_ratios_as_zero(frame):
    df = frame(
        "label string, guess string", [("a", "a"), ("a", "c"), ("b", "a"), ("a", "a")]
    )
    report = {
        row[0]: row[1:]
        for row in metrics.classification_report(df, "label", "guess").collect()
    }
    assert (report["b"], report["c"]) == ((0, 0, 0, 1), (0, 0, 0, 0))
    assert report["weighted"] == pytest.approx((0.5, 0.5, 0.5, 4))
    assert tuple(
        metrics.classification_metrics(df, "label", "guess").first()
    ) == pytest.approx((4, 0.5, 2 / 9))


def test_log_losses_are_bounded(frame):
    df = frame("label int, p array<double>", [(0, [0.0, 1.0])])
    losses = df.select(
        metrics.cross_entropy("label", "p"),
        metrics.binary_cross_entropy(lit([1.0, 1.0]), "p"),
    )
    assert tuple(losses.first()) == pytest.approx(
        (-math.log(1e-7), -math.log(1e-7) / 2)
    )


def test_early_stopping_replay(frame, any_size):
    loss_curves = {
        "stops": [5.0, 4.0, None, 4.0, NAN, 1.0],
        "runs_out": [5.0, 6.0, 3.0, 3.5, None],
        "diverges": [NAN, INF, 1.0],
        "unvalidated": [None, None],
    }
    records = [
        (run, epoch, loss)
        for run in loss_curves
        for epoch, loss in enumerate(loss_curves[run], start=1)
    ]
    df = frame("run string, epoch int, loss double", records)
    assert rows(metrics.best_round(df, "epoch", "loss", [2], ["run"])) == [
        ("diverges", 2, True, 2, None, None),
        ("runs_out", 2, False, 4, 3, 3.0),
        ("stops", 2, True, 5, 2, 4.0),
        ("unvalidated", 2, False, None, None, None),
    ]
