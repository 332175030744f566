import datetime as dt
import json
import math
import string

import pandas as pd
import pytest
from pyspark.sql.functions import lit, parse_json

from datalathe.functions import calendar, distributions, numeric, tensors, text
from tests import brute_force
from tests.helpers import INF, NAN, values


def test_parse_number_accepts_only_finite_ascii_decimals(frame):
    valid_cases = {
        " $1,234.50 ": 1234.5,
        "-.5": -0.5,
        "+3.": 3.0,
        "1e3": 1000.0,
        "$ 7": 7.0,
    }
    invalid_inputs = [
        "",
        "NaN",
        "inf",
        "12d",
        "412 km",
        "1e999",
        "0x10",
        "5\n",
        "\t5",
        "٣",
        None,
    ]
    parsed = values(
        frame("x string", [*valid_cases, *invalid_inputs]), numeric.parse_number("x")
    )
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_parse_date_accepts_only_valid_dates_in_expected_format(frame):
    date_strings = [
        " 2024-02-29 ",
        "2023-02-29",
        "2024-2-9",
        "29/02/2024",
        "2024-02-29 10:00",
        "0000-01-01",
        None,
    ]
    assert values(frame("x string", date_strings), calendar.parse_date("x")) == [
        dt.date(2024, 2, 29),
        *[None] * 6,
    ]
    assert values(
        frame("x string", date_strings[3:4]), calendar.parse_date("x", "dd/MM/yyyy")
    ) == [dt.date(2024, 2, 29)]


def test_scalar_helpers_preserve_nulls(frame):
    df = frame("x double", [-5.0, 0.0, 10.0, 42.0, None])
    assert values(df, numeric.bucket_by_sign("x")) == [
        "negative",
        "zero",
        "small positive",
        "large positive",
        None,
    ]
    assert values(df, numeric.clip("x", 0, 20)) == [0, 0, 10, 20, None]
    assert values(df, numeric.safe_divide(lit(10), "x"))[:3] == [-2, None, 1]
    assert values(
        frame("x double", [NAN, INF, -INF, 1.0]), numeric.finite_or_null("x")
    ) == [None, None, None, 1]


def test_round_half_even_uses_binary_float_value(frame):
    assert values(frame("x double", [0.5, 1.5, 2.5]), numeric.round_half_even("x")) == [
        0,
        2,
        2,
    ]
    assert values(
        frame("x double", [1.015, 0.125]), numeric.round_half_even("x", 2)
    ) == [1.01, 0.12]


def test_seeded_normal_is_standard_normal_and_independent_of_partitioning(spark):
    samples = [
        spark.range(20_000, numPartitions=n)
        .select(numeric.seeded_normal(1, "id"))
        .toPandas()
        for n in (1, 5)
    ]
    assert samples[0].equals(samples[1])
    assert (samples[0].values.mean(), samples[0].values.std()) == pytest.approx(
        (0, 1), abs=0.03
    )


def test_calendar_features_match_pandas(frame):
    days = pd.date_range("2015-12-25", "2016-03-05")
    actual = (
        frame("d date", list(days.date))
        .withColumns(calendar.calendar_features("d"))
        .toPandas()
    )
    for name in (
        "year",
        "month",
        "day",
        "dayofweek",
        "dayofyear",
        "quarter",
        "is_month_start",
        "is_month_end",
    ):
        assert list(actual[name]) == list(getattr(days, name))
    assert list(actual.weekofyear) == list(days.isocalendar().week)
    assert list(actual.is_weekend) == list(days.dayofweek >= 5)


def test_tokenize_splits_on_ascii_punctuation_except_apostrophes(frame):
    punctuation = string.punctuation.replace("'", "")
    lines = ["It's  A\tB\nÉcole", "a\xa0b\rc—d", "x".join(punctuation), "", None]
    expected = [
        ["it's", "a", "b", "école"],
        ["a\xa0b\rc—d"],
        ["x"] * (len(punctuation) - 1),
        [],
        None,
    ]
    assert values(frame("x string", lines), text.tokenize("x")) == expected


def test_extract_keywords_preserves_order_duplicates_and_empty_tokens(frame):
    lines = ["The tide, the TIDE!\xa0is (high) ?!", "   "]
    assert values(frame("x string", lines), text.extract_keywords("x")) == [
        ["tide", "tide", "(high)", ""],
        [],
    ]


def test_response_json_accepts_mixed_result_types(frame):
    responses = values(
        frame("r string", ["3", '["a"]']),
        text.response_json(lit("tool"), parse_json("r")),
    )
    assert [json.loads(response)["result"] for response in responses] == [3, ["a"]]


def test_reshape_slice_and_flatten(frame):
    df = frame("flat array<int>", [list(range(12))]).withColumn(
        "m", tensors.reshape("flat", (3, 4))
    )
    tensor_3d = tensors.reshape("flat", (2, 2, 3))
    assert tuple(
        df.select(
            tensors.tensor_slice("m", rows=1),
            tensors.tensor_slice("m", columns=2),
            tensors.tensor_slice("m", range(1, 3), range(2, 4)),
            tensors.tensor_where("m", lambda x: x > 7, dimensions=2),
            tensor_3d[1][0],
            tensors.flatten_tensor(tensor_3d, 3),
            tensors.reshape("flat", (5, 5)),
        ).first()
    ) == (
        [4, 5, 6, 7],
        [2, 6, 10],
        [[6, 7], [10, 11]],
        [8, 9, 10, 11],
        [6, 7, 8],
        list(range(12)),
        None,
    )


def test_vector_arithmetic(frame):
    df = frame("a array<int>, b array<int>", [([1, 2, 2], [4, 5, 6])])
    product = tensors.elementwise("a", "b", lambda a, b: a * b)
    actual = df.select(
        product,
        tensors.scale("a", 2),
        tensors.dot("a", "b"),
        tensors.l2_norm("a"),
        tensors.arg_max("a"),
    )
    assert tuple(actual.first()) == ([4, 10, 12], [2, 4, 4], 26, 3, 1)


def test_is_finite_vector_rejects_invalid_vectors(frame):
    vectors = [
        [1.0, 2.0],
        [1.0],
        [1.0, None],
        [NAN, 1.0],
        [1.0, INF],
        [-INF, 1.0],
        [None, None],
        [],
        None,
    ]
    assert (
        values(frame("v array<double>", vectors), tensors.is_finite_vector("v", 2))
        == [True] + [False] * 8
    )


def test_normal_cdf_matches_erfc(frame):
    points = [step / 7 for step in range(-70, 71)] + [-1e9, 1e9]
    expected = [math.erfc(-z / math.sqrt(2)) / 2 for z in points]
    assert values(
        frame("z double", points), distributions.normal_cdf("z")
    ) == pytest.approx(expected, abs=1e-14)


def test_student_t_p_value_matches_numerical_integration(frame):
    cases = [
        (t, n)
        for t in (0.0, 0.3, -1.7, 1.8, 2.5, 6.0)
        for n in (1, 2, 9, 300, 99_999, 200_000)
    ]
    p_value = distributions.student_t_p_value("t", "n")
    edge_cases = [(INF, 5), (None, 5), (1.0, 0), (1.959963984540054, 10**12)]
    actual = values(frame("t double, n long", cases + edge_cases), p_value)
    assert actual[:-4] == pytest.approx(
        [brute_force.student_t_two_sided(*case) for case in cases], abs=1e-9
    )
    assert actual[-4:] == [0.0, None, None, pytest.approx(0.05, abs=1e-10)]


def test_pmfs_are_exact_for_small_counts_and_finite_for_large_counts(frame):
    df = frame("k long", list(range(61)))
    poisson = [math.exp(-7.5) * 7.5**k / math.factorial(k) for k in range(61)]
    binomial = [math.comb(60, k) * 0.3**k * 0.7 ** (60 - k) for k in range(61)]
    assert values(df, distributions.poisson_pmf("k", lit(7.5))) == pytest.approx(
        poisson, rel=1e-11
    )
    assert values(
        df, distributions.binomial_pmf("k", lit(60), lit(0.3))
    ) == pytest.approx(binomial, rel=1e-11)
    pmf_at_mean = values(
        frame("k long", [10**17]), distributions.poisson_pmf("k", lit(1e17))
    )
    assert pmf_at_mean == pytest.approx([(2 * math.pi * 1e17) ** -0.5])


def test_tail_probabilities_match_published_critical_values(frame):
    kolmogorov = values(
        frame("x double", [0.0, 0.8276, 1.2238, 1.3581, 1.6276]),
        distributions.kolmogorov_sf("x"),
    )
    assert kolmogorov == pytest.approx([1, 0.5, 0.1, 0.05, 0.01], abs=1e-4)
    statistics = [-30.0, -3.4304, -2.8615, -2.5668, -0.44, 5.0]
    unit_root = values(
        frame("x double", statistics), distributions.unit_root_p_value("x")
    )
    assert unit_root == pytest.approx([0, 0.01, 0.05, 0.1, 0.9, 1], abs=5e-3)
