import datetime as dt

import numpy as np
import pytest
from datalathe.plans.demand import analysis, history, planning, sql
from datalathe.sources.writers import read_published
from tests import brute_force
from tests.compare import assert_same_table, run_sql
from tests.helpers import read_input, read_report, rows, write_input


def make_sale(sale_date, sales, loaded_at, store=1, item=1):
    return (
        sale_date and dt.date.fromisoformat(sale_date),
        store,
        item,
        sales,
        dt.datetime.fromisoformat(loaded_at),
    )


def write_batch(batch_dir, records):
    return f"{write_input(batch_dir, 'demand_history', records)}/demand_history.parquet"


def test_ingest_quarantines_invalid_rows_and_is_idempotent(spark, tmp_path):
    # Some of these rows are intentionally invalid.
    (tmp_path / "feed.csv").write_text(
        "store,item,sale_date,sales,loaded_at\n"
        "1,1,2017-01-01,5,2017-01-02 01:00:00\n"
        "1,1,2017-01-01,,2017-01-03 01:00:00\n"
        "1,2,2017-01-01,-4,2017-01-02 01:00:00\n"
        "1,2,2017-01-01,,2017-01-02 01:00:00\n"
        ",2,2017-01-01,3,2017-01-02 01:00:00\n"
        "1,3,2017-02-30,3,2017-01-02 01:00:00\n"
        "1,3,2017-01-01,many,2017-01-02 01:00:00\n"
        "1,3\n"
    )
    (tmp_path / "more.csv").write_text(
        "item,store,sale_date,sales,loaded_at\n4,1,2017-01-01,6,2017-01-02 01:00:00\n"
    )
    paths = [str(tmp_path / name) for name in ("feed.csv", "more.csv")]
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        history.ingest_demand_files(spark, [str(tmp_path / "absent.csv"), *paths])
    for _ in range(2):
        history_df = history.ingest_demand_files(spark, paths, str(tmp_path / "out"))
    assert rows(history_df.select("item", "sales", "versions")) == [
        (1, None, 2),
        (2, -4, 2),
        (4, 6, 1),
    ]
    reasons = rows(
        history.HistoryStore(spark, str(tmp_path / "out"))
        .quarantine.read()
        .select("reason")
    )
    assert reasons == [
        ("malformed_row",),
        ("missing_key",),
        ("unreadable_sale_date",),
        ("unreadable_sales",),
    ]


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    null_key_row = make_sale(None, 9, "2017-02-02")
    batches = {
        "first": [
            make_sale("2017-01-01", 1, "2017-01-02"),
            make_sale("2017-02-01", 2, "2017-02-02"),
            null_key_row,
        ],
        "second": [
            make_sale("2017-01-01", None, "2017-03-01"),
            make_sale("2017-02-01", 7, "2017-02-02"),
        ],
    }
    paths = {
        name: write_batch(tmp_path / name, records) for name, records in batches.items()
    }
    for name in ("second", "first", "first"):
        history.merge_demand_batch(
            spark, paths[name], name, f"{tmp_path}/demand_history"
        )
    assert rows(history.read_history(spark, str(tmp_path)).select("sales")) == [
        (None,),
        (7,),
    ]
    assert (
        history.HistoryStore(spark, f"{tmp_path}/demand_history")
        .quarantine.read()
        .count()
        == 1
    )


def test_upsert_rerun_reports_same_outcomes(spark, tmp_path):
    initial_rows = [
        make_sale("2017-11-01", 1, "2017-11-02"),
        make_sale("2017-11-02", None, "2017-11-03"),
    ]
    incremental_rows = [
        make_sale(f"2017-11-0{day}", None, "2017-12-09") for day in (1, 2, 3)
    ]
    input_dir = write_input(tmp_path, "demand_history", initial_rows + incremental_rows)
    for _ in range(2):
        upserted_df = history.demand_history_upsert(
            spark, input_dir, str(tmp_path / "out")
        )
        assert [row[-1] for row in rows(upserted_df)] == [
            "updated",
            "unchanged",
            "inserted",
        ]


def test_wide_export_unpivots_to_original_daily_rows(spark, data_dir):
    wide_df = analysis.demand_weekly_wide(spark, data_dir)
    daily_table = analysis.weekly_wide_to_long(wide_df).toArrow()
    assert daily_table.num_rows == 7 * wide_df.count()
    assert_same_table(
        daily_table.drop_null(),
        run_sql(sql.CURRENT_ROWS, data_dir).drop("loaded_at").drop_null(),
    )


def test_approximate_profile_is_within_error_bounds(spark, data_dir):
    raw = read_input(data_dir, "demand_history").dropna()
    periods = dict(list(raw.groupby(raw.sale_date.astype(str).str[:7]))) | {"all": raw}
    profile = analysis.demand_approx_profile(spark, data_dir).collect()
    assert sorted(row.period for row in profile) == sorted(periods)
    for row in profile:
        group, sales = periods[row.period], periods[row.period].sales
        assert (row.n_rows, *row[5:8]) == pytest.approx(
            (len(group), sales.min(), sales.max(), sales.mean())
        )
        distinct_counts = [
            group.groupby(keys).ngroups for keys in ("store", "item", ["store", "item"])
        ]
        assert row[2:5] == pytest.approx(distinct_counts, rel=0.05, abs=1)
        for probability, quantile in zip((0.25, 0.5, 0.75), row[8:], strict=True):
            assert (
                (sales < quantile).mean() - 0.01
                <= probability
                <= (sales <= quantile).mean() + 0.01
            )


def test_stationarity_statistics_match_per_series_dickey_fuller(spark, data_dir):
    current = (
        run_sql(sql.CURRENT_ROWS, data_dir)
        .to_pandas()
        .dropna()
        .sort_values("sale_date")
    )
    expected = {
        (*key, transform): (len(x), *(brute_force.dickey_fuller(x) or (None, None)))
        for key, sales in current.groupby(["store", "item"]).sales
        for transform, x in (
            ("level", sales.to_numpy()),
            ("difference", np.diff(sales)),
        )
        if len(x) >= 30
    }
    actual = {
        row[:3]: row[3:6]
        for row in analysis.demand_stationarity_test(spark, data_dir).collect()
    }
    assert actual == {key: pytest.approx(result) for key, result in expected.items()}


def test_forecast_intervals_cover_holdout_and_beat_empirical_quantile_baseline(
    spark, data_dir, tmp_path
):
    intervals = planning.demand_forecast_intervals(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    assert (
        (0 <= intervals.p10)
        & (intervals.p10 <= intervals.p50)
        & (intervals.p50 <= intervals.p90)
    ).all()
    assert set(intervals.groupby(["run", "store", "item"]).size()) == {90}
    holdout = intervals.dropna(subset="actual")
    levels = np.array(list(planning.QUANTILES.values()))
    assert (
        0.02 < (holdout.actual < holdout.p10).mean() <= 0.2
        and 0.02 < (holdout.actual > holdout.p90).mean() <= 0.2
    )

    def compute_pinball_loss(quantiles):
        errors = holdout.actual.to_numpy()[:, None] - quantiles.to_numpy()
        return np.maximum(levels * errors, (levels - 1) * errors).mean()

    train = run_sql(
        f"FROM ({sql.CURRENT_ROWS}) WHERE sale_date < '2017-01-01'", data_dir
    ).to_pandas()
    baseline = train.groupby(["store", "item"]).sales.quantile(levels).unstack()
    loss = compute_pinball_loss(holdout[list(planning.QUANTILES)])
    assert loss < compute_pinball_loss(
        baseline.loc[list(zip(holdout.store, holdout["item"], strict=True))]
    )
    assert read_report(tmp_path / "backtest").pinball_loss.item() == pytest.approx(loss)


def test_sales_after_forecast_origin_do_not_leak_into_intervals(frame):
    origin = dt.date(2020, 6, 1)
    schema = "store long, item long, sale_date date, sales long"
    sales = [
        (1, 1, origin + dt.timedelta(day), day % 5 if day <= 0 else 900)
        for day in range(-60, 9)
    ]
    actual_df, expected_df = (
        planning.forecast_quantiles(frame(schema, data), origin)
        for data in (sales, sales[:61])
    )
    assert rows(actual_df) == rows(expected_df)


def test_hierarchy_reconciliation_finds_nearest_coherent_forecasts(spark, tmp_path):
    # The first series has no recent sales, so reconciliation would push it negative without the lower bound of zero.
    spans = {
        (1, 1): (40, 300),
        (1, 2): (0, 20),
        (1, 3): (4, 90),
        (2, 1): (5, 400),
        (2, 2): (0, 9),
        (3, 1): (0, 400),
    }
    sales = [
        make_sale(
            str(dt.date(2017, 12, 31) - dt.timedelta(age)),
            9 * store + age % 7 * item,
            "2018-01-01",
            store,
            item,
        )
        for (store, item), span in spans.items()
        for age in range(*span)
    ]
    input_dir = write_input(tmp_path, "demand_history", sales)
    actual = (
        planning.demand_hierarchy_forecast(spark, input_dir)
        .toPandas()
        .sort_values(["sale_date", "store", "item"])
    )
    baseline = (
        run_sql(sql.RECURSIVE_BASELINE, input_dir)
        .to_pandas()
        .sort_values(["sale_date", "store", "item"])
    )
    np.testing.assert_allclose(
        actual.base_forecast[actual.level == "series"], baseline.forecast
    )

    nodes, (base, reconciled) = actual[:12], (
        actual[name].to_numpy().reshape(90, 12) for name in actual.columns[-2:]
    )
    node_keys = nodes[["store", "item"]].to_numpy()[:, None]
    sum_matrix = (np.isnan(node_keys) | (node_keys == list(spans))).all(axis=2)
    assert list(nodes.n_series) == list(sum_matrix.sum(axis=1))
    series = np.zeros((90, 6))
    for _ in range(200):
        series = np.maximum(
            series
            - (series @ sum_matrix.T - base) / sum_matrix.sum(axis=1) @ sum_matrix / 3,
            0,
        )
    assert (series == 0).any() and np.abs(reconciled - base).max() > 1
    np.testing.assert_allclose(reconciled, series @ sum_matrix.T, atol=0.01, rtol=0)
