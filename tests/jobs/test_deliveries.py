import datetime as dt
import shutil
import subprocess
import sys
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

import datalathe
from datalathe.models.forests import ForestSetting
from datalathe.operators.cleaning import SalesTable
from datalathe.plans.deliveries import ingest, modelling, serving, sql
from datalathe.plans.deliveries.preparation import add_scoring_features
from datalathe.sources.schemas import SCHEMAS
from datalathe.sources.writers import read_published
from tests import brute_force
from tests.compare import run_sql
from tests.helpers import read_report, rows


@pytest.fixture(scope="module")
def features(data_dir):
    return (
        run_sql(sql.FEATURES, data_dir)
        .to_pandas()
        .sort_values(["report_date", "line_no"])
        .set_index("line_no")
    )


def test_ridge_predictions_match_closed_form_solution(spark, data_dir, features):
    design = run_sql(sql.DESIGN_MATRIX, data_dir).to_pandas()
    inputs = design.pivot(
        index=["subset", "line_no"], columns="feature", values="value"
    ).fillna(0)
    train = inputs.loc["train"]
    test = inputs.loc["test"]
    expected = brute_force.predict_ridge(
        train.to_numpy(), features.units_sold[train.index].to_numpy(), test.to_numpy()
    )
    predictions = (
        modelling.deliveries_ridge_predictions(spark, data_dir)
        .toPandas()
        .sort_values("line_no")
    )
    assert list(predictions.actual) == list(features.units_sold[test.index])
    np.testing.assert_allclose(predictions.predicted, expected, atol=1e-5)


def test_trend_forecasts_match_per_series_ridge_fit(spark, data_dir, features):
    key_defaults = {"dealer": "", "model": ""}
    actual = (
        modelling.deliveries_trend_forecast(spark, data_dir)
        .toPandas()
        .fillna(key_defaults)
        .sort_values("step")
    )
    forecasts = actual.groupby(list(key_defaults))
    histories = features.fillna(key_defaults).groupby(list(key_defaults))
    assert len(actual) == 4 * histories.ngroups
    for key, series in histories:
        period, last = (
            3 if series.quarter.nunique() > 1 and series.month.nunique() <= 4 else 1
        ), series.iloc[-1]
        months = pd.PeriodIndex(
            [pd.Period(last.report_date, "M") + period * step for step in range(1, 5)]
        )
        x_future = np.column_stack(
            [
                last.time_index + np.arange(1, 5),
                months.year,
                months.quarter,
                months.month,
            ]
        )
        x_train = series[["time_index", "year", "quarter", "month"]].to_numpy(float)
        scale = np.where(x_train.std(axis=0) > 0, x_train.std(axis=0), 1)
        expected = brute_force.predict_ridge(
            x_train / scale, series.units_sold.to_numpy(), x_future / scale
        )
        assert list(forecasts.get_group(key).forecast_date) == list(
            months.start_time.date
        )
        np.testing.assert_allclose(
            forecasts.get_group(key).forecast, expected, rtol=1e-9, atol=1e-6
        )


def test_forest_tuning_selects_lowest_rmse_and_beats_mean_baseline(
    spark, data_dir, features
):
    grid = [
        setting._replace(n_trees=setting.n_trees // 10)
        for setting in modelling.FOREST_GRID
    ]
    tuning = modelling.deliveries_forest_tuning(spark, data_dir, grid).toPandas()
    assert (
        len(tuning) == 12
        and set(tuning.n_folds) == {3}
        and tuning.mean_rmse.nunique() == 12
    )
    assert (
        list(tuning.is_best)
        == list(tuning.index == tuning.mean_rmse.idxmin())
        == list(tuning.holdout_rmse.notna())
    )
    train, test = np.split(features.units_sold.to_numpy(), [len(features) * 4 // 5])
    assert tuning.holdout_rmse.max() < np.sqrt(np.square(test - train.mean()).mean())


@pytest.fixture(scope="module")
def study(spark, data_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("study")
    return (
        out_dir,
        modelling.deliveries_model_scoring(
            spark, data_dir, str(out_dir), [ForestSetting(8, 5)]
        ).toPandas(),
    )


def test_study_beats_mean_baseline_and_reports_numeric_ratios(
    data_dir, features, study
):
    scores = read_report(study[0] / "leaderboard")
    train, test = np.split(features.units_sold.to_numpy(), [len(features) * 4 // 5])
    assert list(scores.mean_rmse) == pytest.approx(
        [np.sqrt(np.square(test - train.mean()).mean())] * 3
    )
    assert (scores.rmse < scores.mean_rmse).all() and list(scores.r2) == pytest.approx(
        1 - scores.rmse**2 / test.var()
    )
    inferred_schema = run_sql(sql.SCHEMA_DETECTION, data_dir).to_pandas()
    types = (
        read_report(study[0] / "column_types")
        .dropna()
        .merge(inferred_schema, on="column_name")
    )
    assert len(types) == 10 and list(types.number_share_x) == pytest.approx(
        list(types.number_share_y)
    )
    assert list(types.share_disagrees) == list(types.fixed_type != types.inferred_type)


def test_saved_best_model_assigns_row_statuses_and_reproduces_test_error(
    data_dir, features, study
):
    scored = study[1].set_index("line_no")
    best = read_report(study[0] / "leaderboard").query("place == 1").iloc[0]
    clean = run_sql(sql.CLEAN, data_dir).to_pandas()
    n_train = len(features) * 4 // 5
    assert scored.index.is_unique and set(scored.index[scored.actual.notna()]) == set(
        clean.line_no
    )
    assert list(scored.status[features.index]) == ["train"] * n_train + ["test"] * (
        len(features) - n_train
    )
    assert set(scored.status.drop(features.index)) == {"no_features", "unreported"}
    assert scored.predicted.isna().equals(scored.status == "no_features") and set(
        scored.model_name
    ) == {best.model}
    errors = (scored.actual - scored.predicted)[scored.status == "test"]
    assert (errors.abs().mean(), np.square(errors).mean() ** 0.5) == pytest.approx(
        (best.mae, best.rmse)
    )


def test_null_target_rows_get_features_but_are_excluded_from_lags(frame):
    units = [10.0, 20.0, None, 30.0, 60.0, None, None, 50.0, None]
    records = [
        (n, dt.date(2020, n + 1, 1), None, units_sold)
        for n, units_sold in enumerate(units)
    ]
    sales_df = frame("line_no long, day date, dealer string, units double", records)
    features_df = add_scoring_features(
        SalesTable(sales_df, "line_no", "day", "units", None)
    )
    assert rows(
        features_df.select(
            "line_no", "time_index", "lag_1", "lag_4", "roll_mean_2", "pct_change"
        )
    )[4:] == [
        (4, 3, 30, None, 25, 0.5),
        *[(n, 4, 60, 10, 45, 1) for n in (5, 6, 7)],
        (8, 5, 50, 20, 55, pytest.approx(-1 / 6)),
    ]


def test_ingest_loads_or_quarantines_every_row(spark, tmp_path):
    # Synthetic CSV rows, some of them intentionally invalid.
    dates = [
        "2020-04-01",
        "04/01/2020",
        " Q2 2020 ",
        "2020",
        "02/30/2020",
        "q2 2020",
        "0000",
        "4/1/2020",
        "2020",
        "?",
    ]
    units = ['"1,200"', "$1200", "1.2e3", "0", "1", "1", "1", "1", "12d", ""]
    lines = [
        f'{n},{day},"A, ""B""\nC",,,{sold},,,,,,'
        for n, (day, sold) in enumerate(zip(dates, units, strict=True))
    ]
    header = ",".join(
        column.split()[0] for column in SCHEMAS["vehicle_deliveries"].split(",")
    )
    (tmp_path / "export.csv").write_text("\n".join([header, *lines]))
    audit_df = ingest.ingest_deliveries_export(
        spark, str(tmp_path / "export.csv"), str(tmp_path)
    )
    april = dt.date(2020, 4, 1)
    january = dt.date(2020, 1, 1)
    assert [row[1:] for row in rows(audit_df)] == [
        (april, "yyyy-MM-dd", 1200, "kept", None),
        (april, "MM/dd/yyyy", 1200, "repeated", 0),
        (april, "Qn yyyy", 1200, "repeated", 0),
        (january, "yyyy", 0, "kept", None),
        *[(None, None, 1, "bad_date", None)] * 4,
        (january, "yyyy", None, "bad_target", None),
        (None, None, None, "bad_date", None),
    ]
    valid_df, quarantine_df = (
        read_published(spark, str(tmp_path / name))
        for name in ("deliveries", "quarantine")
    )
    assert rows(valid_df.select("line_no", "dealer")) == [
        (0, 'A, "B"\nC'),
        (3, 'A, "B"\nC'),
    ]
    assert rows(quarantine_df.select("line_no", "report_date")) == [
        (n, dates[n]) for n in range(10) if n not in (0, 3)
    ]


def write_export(path, n_months):
    dates = pd.date_range("2018-01-01", periods=n_months, freq="MS")
    lines = [
        f'{day:%d.%m.%Y},"{1000 + 400 * (n % 2):,}",${90 - n % 2},{"ns"[n % 2]}'
        for n, day in enumerate(dates)
    ]
    path.write_text(
        "\n".join(
            [
                " Period Date ,Total Sales,Avg Price ($),Region",
                *lines,
                lines[0],
                "soon,1,1,n",
            ]
        )
    )
    return str(path)


@pytest.fixture(scope="module")
def foreign_study(spark, tmp_path_factory):
    study_dir = tmp_path_factory.mktemp("foreign")
    paths = [str(study_dir / "absent.csv"), write_export(study_dir / "export.csv", 64)]
    grid = [ForestSetting(8, 2), ForestSetting(8)]
    return (
        study_dir,
        modelling.study_sales_export(
            spark, paths, str(study_dir), grid, ["dd.MM.yyyy"]
        ).toPandas(),
    )


def test_study_handles_export_with_unknown_schema(foreign_study):
    study_dir, scores = foreign_study
    assert set(scores.model) == {"ridge", "random_forest", "tuned_forest"}
    assert set(zip(scores.train_rows, scores.test_rows, strict=True)) == {(48, 12)}
    assert (
        scores.sort_values("place").rmse.is_monotonic_increasing
        and (scores.rmse < scores.mean_rmse).all()
    )
    assert len(read_report(study_dir / "holdout_predictions")) == 12
    assert read_report(study_dir / "forecast").forecast_date.min() == "2023-05-01"
    assert list(read_report(study_dir / "correlations").r) == pytest.approx([1, -1])


def test_separate_process_scores_unreported_row_using_only_saved_forest(
    spark, foreign_study, tmp_path
):
    shutil.copytree(foreign_study[0] / "model", tmp_path / "model")
    with open(write_export(tmp_path / "later.csv", 7), "a") as export:
        export.write("\n01.08.2018,n/a,$89,s")
    options = [
        "--model-dir",
        tmp_path / "model",
        "--paths",
        export.name,
        "--output-dir",
        tmp_path / "scores",
    ]
    command = [
        sys.executable,
        "-m",
        "datalathe",
        "score_sales_export",
        "--cores",
        "2",
        *options,
    ]
    subprocess.run(
        command,
        cwd=Path(datalathe.__file__).parents[1],
        check=True,
        capture_output=True,
        timeout=300,
    )
    scored = rows(read_published(spark, str(tmp_path / "scores")))
    assert [row[2:] for row in scored[3:]] == [
        ("no_features", 1400, None),
        *[("train", units, pytest.approx(units)) for units in (1000, 1400, 1000)],
        ("unreported", None, pytest.approx(1400)),
    ]
    assert scored[0][1].endswith("forest")


def test_scoring_raises_on_missing_model_incomplete_model_or_missing_column(
    spark, foreign_study, tmp_path
):
    model_dir = foreign_study[0] / "model"
    export = tmp_path / "narrow.csv"
    export.write_text("Period Date,Total Sales,Region\n01.01.2018,5,n")
    shutil.copytree(
        model_dir,
        tmp_path / "damaged",
        ignore=shutil.ignore_patterns("*OneHotEncoder*"),
    )
    for path, message in (
        (tmp_path, "No finished output"),
        (tmp_path / "damaged", "incomplete"),
        (model_dir, "price"),
    ):
        with pytest.raises((FileNotFoundError, ValueError), match=message):
            serving.score_sales_export(spark, str(path), [str(export)])


def test_study_raises_when_no_rows_remain(spark, tmp_path):
    with pytest.raises(ValueError, match="No rows are left"):
        modelling.study_sales_export(
            spark, [write_export(tmp_path / "export.csv", 3)], date_forms=["dd.MM.yyyy"]
        )
