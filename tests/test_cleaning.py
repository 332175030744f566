import datetime as dt

import pytest
from pyspark.sql.functions import col, lit

from datalathe.operators import cleaning, profiling, reshape, seasonality
from tests.helpers import INF, NAN, rows, values

DAY = dt.date(2024, 1, 1)


def test_selects_columns_by_name_and_type(frame):
    df = frame("a int, b string, c double", [])
    assert cleaning.select_columns(df, kind="numeric", drop=["a"]).columns == ["c"]
    assert cleaning.select_columns(df, keep=["c", "b"], kind="other").columns == ["b"]


def test_missing_values_never_match_a_filter(frame):
    df = frame("id int, x double", [(1, 5.0), (2, NAN), (3, None), (4, INF), (5, 1.0)])
    assert values(cleaning.filter_rows(df, col("x") > 2, require=["x"]), "id") == [1]
    assert values(cleaning.drop_missing(df), "id") == [1, 5]
    assert values(cleaning.filter_by_keys(df, "id", [2, 9]), "id") == [2]


def test_add_ratio_requires_numeric_columns(frame):
    df = frame("a int, b int, c string", [(10, 2, "x"), (5, 0, "y")])
    assert values(cleaning.add_ratio(df, "r", "a", "b"), "r") == [5.0, None]
    with pytest.raises(TypeError, match="numeric"):
        cleaning.add_ratio(df, "r", "c", "b")


def test_column_names_are_normalized_and_must_be_unique(frame):
    df = frame("a int, b int", [])
    assert cleaning.normalize_names(
        df.toDF(" Avg. Price ($)", "Units-Sold")
    ).columns == ["avg_price", "units_sold"]
    with pytest.raises(ValueError, match="same name"):
        cleaning.normalize_names(df.toDF("Units Sold", "units_sold"))
    with pytest.raises(ValueError, match="No target"):
        cleaning.detect_roles(["date", "price"])


def test_coerce_numeric_seventy_percent_threshold_is_inclusive(frame):
    df = frame(
        "a string, b string", [("$1,000", "1")] * 6 + [("2", None)] + [("n/a", "x")] * 3
    )
    assert dict(cleaning.coerce_numeric(df).dtypes) == {"a": "double", "b": "string"}


def test_missing_date_column_defaults_to_quarter_ends(frame):
    raw_df = frame(
        "line_no long, Volume string", [(30, "3"), (10, "1"), (20, "x"), (40, "3")]
    )
    assert rows(cleaning.clean_sales_table(raw_df).rows) == [
        (10, 1.0, dt.date(2015, 3, 31)),
        (30, 3.0, dt.date(2015, 9, 30)),
        (40, 3.0, dt.date(2015, 12, 31)),
    ]


def test_combines_year_and_month_columns_into_date(frame):
    raw_df = frame(
        "line_no long, Year int, Month string, Sales string",
        [(1, 2020, "7", "1"), (2, 2020, "13", "1")],
    )
    table = cleaning.clean_sales_table(raw_df)
    assert (table.date, rows(table.rows)) == ("date", [(1, dt.date(2020, 7, 1), 1.0)])


def test_imputer_strategies(frame):
    records = [(1.0, 2.0, "y", None), (4.0, 3.0, "x", NAN), (NAN, None, None, None)]
    df = frame("a double, b double, c string, d double", records)
    fill_values = cleaning.fit_imputer(
        df, {"a": "median", "b": "rounded_mean", "c": "mode", "d": "mean"}
    )
    assert fill_values == {"a": 2.5, "b": 2.0, "c": "x", "d": None}
    assert tuple(cleaning.impute(df, fill_values | {"d": 0.0}).collect()[2]) == (
        2.5,
        2.0,
        "x",
        0.0,
    )


def test_profiles_include_columns_with_all_values_missing(frame):
    df = frame(
        "a double, b double, c double",
        [(1.0, 0.1, None), (2.0, 0.1, NAN), (2.0, 0.1, NAN)],
    )
    assert values(profiling.missing_profile(df), "column_name") == ["c", "a", "b"]
    assert values(profiling.duplicate_count(df)) == [1]
    assert rows(profiling.value_counts(df, "a")) == [(1.0, 1), (2.0, 2)]
    assert rows(profiling.describe_numeric(df, ["b", "c"]).select("n", "std")) == [
        (0, None),
        (3, 0.0),
    ]
    assert rows(profiling.target_correlations(df, ["a", "b", "c"], "a")) == [
        ("a", 3, 1.0, 1),
        ("b", 3, None, 2),
        ("c", 0, None, 3),
    ]


def test_histogram_and_kde_handle_degenerate_columns(frame):
    constant_df = frame("x double", [3.0, 3.0])
    null_df = frame("x double", [None])
    assert rows(profiling.histogram(constant_df, "x", 2)) == [
        (0, 2.5, 3.0, 0, 0.0),
        (1, 3.0, 3.5, 2, 2.0),
    ]
    assert (
        profiling.histogram(null_df, "x").count()
        == profiling.kde(constant_df, "x").count()
        == 0
    )


def test_pivot_mean_has_a_column_per_value(frame):
    df = frame("store int, item string, x int", [(1, "b", 1), (1, "b", 3), (2, "a", 5)])
    assert rows(seasonality.pivot_mean(df, "store", "item", "x")) == [
        (1, None, 2.0),
        (2, 5.0, None),
    ]


def test_fills_missing_dates_and_trims_to_date_range(frame):
    df = frame(
        "key int, day date, x int",
        [(1, DAY + dt.timedelta(offset), offset) for offset in (-9, 1, 9)],
    )
    filled_df = reshape.fill_missing_dates(
        df, ["key"], "day", lit(DAY), lit(DAY + dt.timedelta(2))
    )
    assert [row[2:] for row in rows(filled_df)] == [
        (None, False),
        (1, True),
        (None, False),
    ]
    assert reshape.fill_missing_dates(df, ["key"], "day").count() == 19


def test_reshape_rejects_duplicate_keys(frame):
    df = frame("key int, day date, x int", [(1, DAY, 1), (1, DAY, 2)])
    for reshaped_df in (
        reshape.fill_missing_dates(df, ["key"], "day"),
        reshape.to_wide(df, ["day"], "key", "x", {1: "one"}),
    ):
        with pytest.raises(Exception, match="Several rows"):
            reshaped_df.collect()


def test_set_operations(frame):
    result = frame("id int", [1, 2, 2, 2])
    expected = frame("id int", [2, 3, 1])
    assert rows(reshape.reconcile_ids(result, expected, ["id"])) == [
        (2, "surplus", 2),
        (3, "missing", 1),
    ]
    assert rows(
        reshape.distinct_values(reshape.union_by_name([result, expected]), ["id"])
    ) == [(1,), (2,), (3,)]
