"""Small test cases with hand-calculated expected results. All input rows are synthetic."""

import datetime as dt
import math

import pytest
from pytest import approx

from datalathe.plans.assistant.jobs import request_keyword_counts
from datalathe.plans.countries import scoring
from datalathe.plans.deliveries import preparation
from datalathe.plans.demand import analysis
from datalathe.plans.evaluation.jobs import training_curve_comparison
from datalathe.plans.language.jobs import next_word_model_comparison
from datalathe.plans.staff import jobs as staff_jobs
from tests.helpers import NAN, read_report, rows, write_input

SATURDAY = dt.date(2016, 12, 31)
SUNDAY = dt.date(2017, 1, 1)
EARLY = dt.datetime(2017, 1, 2)
LATE = dt.datetime(2017, 1, 3)


def assert_rows(df, expected):
    assert rows(df) == [approx(row) for row in expected]


@pytest.fixture
def demand(tmp_path):
    current = [
        (SATURDAY, 1, 9, 2),
        (SUNDAY, 1, 9, 4),
        (SUNDAY, 1, 10, 10),
        (SATURDAY, 2, 10, 0),
        (SUNDAY, 2, 10, None),
    ]
    superseded = [
        (SUNDAY, 1, 9, 77, EARLY),
        (SUNDAY, 2, 10, 77, EARLY),
        (SUNDAY, None, 9, 77, LATE),
    ]
    return write_input(
        tmp_path, "demand_history", [(*row, LATE) for row in current] + superseded
    )


def test_demand_report(spark, demand):
    report = {
        row[:2]: row[2] for row in analysis.demand_eda_report(spark, demand).collect()
    }
    sections = {
        "summary": {"rows": 5, "stores": 2, "items": 2, "series": 3, "missing_sales": 1}
        | {
            "first_date": 20161231,
            "last_date": 20170101,
            "mean": 4,
            "std": math.sqrt(56 / 3),
        }
        | {"min": 0, "q1": 1.5, "median": 3, "q3": 5.5, "max": 10},
        "daily_total": {"2016-12-31": 2, "2017-01-01": 14},
        "weekday_mean": {"5": 1, "6": 7},
        "month_mean": {"12": 1, "1": 7},
        "series_mean": {"1/9": 3, "1/10": 10, "2/10": 0},
    }
    expected = {
        (name, label): value
        for name, metrics in sections.items()
        for label, value in metrics.items()
    }
    assert report == approx(expected, rel=1e-12)


def test_top_items(spark, demand):
    expected = [
        (1, 1, 10, 10, 10, 0.625),
        (1, 2, 9, 6, 3, 0.375),
        (2, 1, 10, 0, 0, None),
    ]
    assert_rows(analysis.demand_top_items(spark, demand), expected)


def test_store_item_means(spark, demand, tmp_path):
    means_df = analysis.demand_store_item_means(
        spark, demand, str(tmp_path), items_per_sheet=1
    )
    assert rows(means_df) == [(1, 2, [3, 10]), (2, 1, [None, 0])]
    assert read_report(tmp_path / "sheet_2").to_dict("list") == {
        "store": [1, 2],
        "10": [10, 0],
    }


def test_drift_histogram(spark, demand):
    production = [("production", 0, 0, 5, 1, 0.1), ("production", 1, 5, 10, 1, 0.1)]
    training = [("training", 0, 0, 5, 2, 0.2), ("training", 1, 5, 10, 0, 0)]
    assert_rows(
        analysis.demand_drift_histogram(spark, demand, bins=2), production + training
    )


@pytest.fixture
def deliveries(tmp_path):
    records = [
        (1, "2020-01-05", "b", "north", "x", "1", "2", "$30", "5", "1", None, None),
        (2, "2020-01-20", "a", "north", "x", "2", "4", "$20", "5", "3", None, None),
        (3, "2020-02-01", None, "south", "x", "3", "6", "n/a", "5", "2", None, None),
        (4, "2020-02-01", None, "south", "x", "3.0", "6", "", "5", "2", None, None),
        (5, "2020-02-31", "c", "south", "x", "9", "9", "9", "9", "9", None, None),
    ]
    return write_input(tmp_path, "vehicle_deliveries", records)


def test_categorical_profile(spark, deliveries):
    expected = [
        ("dealer", 2, 1, 1 / 3, 2, "a", 1),
        ("model", 3, 0, 0, 1, "x", 3),
        ("source_type", 0, 3, 1, 0, None, 0),
        ("territory", 3, 0, 0, 2, "north", 2),
        ("trim_code", 0, 3, 1, 0, None, 0),
    ]
    assert_rows(preparation.deliveries_categorical_profile(spark, deliveries), expected)


def test_delivery_correlations_and_price_trend(spark, deliveries):
    units_corr_df = preparation.deliveries_correlation_matrix(spark, deliveries).filter(
        "column_b = 'units_sold'"
    )
    expected = [
        ("avg_price_usd", 2, -1),
        ("battery_kwh", 3, None),
        ("production_units", 3, 1),
        ("range_km", 3, 0.5),
    ]
    assert_rows(units_corr_df.drop("column_b"), [*expected, ("units_sold", 3, 1)])
    expected_trend = [
        (dt.date(2020, 1, 1), 2, 3, 25),
        (dt.date(2020, 2, 1), 1, 3, None),
    ]
    assert rows(preparation.deliveries_price_trend(spark, deliveries)) == expected_trend


@pytest.fixture
def countries(tmp_path):
    # Only child mortality, income and life expectancy vary. Their interquartile ranges are 20, 2 and 1.
    varying = {
        "A": (10.0, 4, 70.0),
        "B": (20.0, 1, 71.0),
        "C": (50.0, 0, 69.0),
        "D": (NAN, None, None),
    }
    records = [
        (name, mort, 1.0, 1.0, 1.0, income, 1.0, life, 1.0, 1)
        for name, (mort, income, life) in varying.items()
    ]
    return write_input(tmp_path, "country_indicators", records + records[:1])


def test_priority_tiers_and_tier_summary(spark, countries):
    low, medium, high = scoring.TIERS
    expected_tiers = [
        ("A", -2 / 6, low, 3),
        ("B", -1 / 6, medium, 2),
        ("C", 3 / 6, high, 1),
        ("D", None, None, None),
    ]
    assert_rows(scoring.country_priority_tiers(spark, countries), expected_tiers)
    expected_summary = [
        (high, 1, 0, "C", 3 / 6),
        (low, 1, 1, "A", -2 / 6),
        (medium, 1, 2, "B", -1 / 6),
    ]
    assert_rows(scoring.country_tier_summary(spark, countries), expected_summary)


def test_country_correlations(spark, countries):
    correlations = {
        row[:2]: row[2:]
        for row in scoring.country_correlation_matrix(spark, countries).collect()
    }
    assert (
        correlations["child_mort", "life_expec"]
        == correlations["life_expec", "child_mort"]
    )
    assert correlations["child_mort", "life_expec"] == approx(
        (3, -30 / math.sqrt(2600 / 3 * 2))
    )
    assert correlations["child_mort", "health"] == (3, None) and len(correlations) == 81


@pytest.fixture
def staff(tmp_path):
    employees = [
        ("Ops", 10.0, 2.0),
        ("Ops", NAN, None),
        ("Lab", 30.0, 5.0),
        ("Lab", 20.0, NAN),
        (None, 99.0, None),
    ]
    records = [
        (n, "Kim", dept, salary, 30.0, 1, rating)
        for n, (dept, salary, rating) in enumerate(employees)
    ]
    return write_input(tmp_path, "employees", records)


def test_department_means_and_salary_statistics(spark, staff):
    assert_rows(
        staff_jobs.employee_department_means(spark, staff),
        [("Lab", 2, 25, 5, 1), ("Ops", 2, 10, 2, 2)],
    )
    assert_rows(
        staff_jobs.salary_statistics(spark, staff),
        [(2, 20, math.sqrt(200), 10, 15, 20, 25, 30, 10, 20)],
    )


def test_salary_density(spark, staff):
    curve = rows(staff_jobs.salary_density(spark, staff))
    bandwidth = math.sqrt(200) * 2**-0.2
    density = sum(math.exp(-((dx / bandwidth) ** 2) / 2) for dx in (10, 30)) / (
        2 * bandwidth * math.sqrt(2 * math.pi)
    )
    assert [curve[0], curve[-1]] == [
        approx((0, 0, density)),
        approx((999, 40, density)),
    ]


def test_next_word_models(spark, tmp_path):
    input_dir = write_input(tmp_path, "corpus_lines", [(1, "a b c"), (2, "D b e")])
    expected = [
        (0, 4, 0.5, (math.log(3) + math.log(6)) / 2),
        (1, 4, 0.75, math.log(2) / 2),
        (2, 4, 1, 0),
    ]
    assert_rows(next_word_model_comparison(spark, input_dir), expected)


def test_keyword_counts(spark, tmp_path):
    requests = [
        (1, 1, EARLY, "The sea, the SEA!"),
        (2, 1, EARLY, "calm sea"),
        (2, 1, EARLY, "calm sea"),
    ]
    input_dir = write_input(tmp_path, "agent_requests", requests)
    assert rows(request_keyword_counts(spark, input_dir)) == [
        ("calm", 1, 1),
        ("sea", 3, 2),
    ]


def test_mean_learning_curves(spark, tmp_path):
    logs = [
        (1, "m", 1, 4.0, 6.0, 0.25),
        (1, "m", 1, 4.0, 6.0, 0.25),
        (2, "m", 1, 2.0, NAN, 0.75),
    ]
    input_dir = write_input(
        tmp_path, "training_curves", [*logs, (2, "m", 2, 1.0, None, None)]
    )
    assert rows(training_curve_comparison(spark, input_dir)) == [
        ("m", 1, 2, 3, 6, 0.5),
        ("m", 2, 1, 1, None, None),
    ]
