"""Fit, tune and compare regression models for units sold, and forecast future periods."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product, starmap
from statistics import fmean

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from datalathe.models.forests import (
    ForestSetting,
    fit_forest_regressors,
    forest_predictions,
)
from datalathe.models.linear import fit_ridge, trend_forecast
from datalathe.models.selection import (
    Fold,
    GridResult,
    compare_models,
    encode_folds,
    grid_search,
)
from datalathe.operators.cleaning import SalesTable, normalize_names, numeric_columns
from datalathe.operators.joins import map_values
from datalathe.operators.metrics import regression_metrics, rmse
from datalathe.operators.profiling import missing_profile, target_correlations
from datalathe.operators.splits import (
    SplitBounds,
    expanding_folds,
    expanding_split_bounds,
)
from datalathe.plans.deliveries.preparation import (
    LINE_NUMBER_COLUMN,
    ModelTable,
    add_report_features,
    clean_export,
    column_types,
    read_clean_deliveries,
    read_export,
    get_series_keys,
)
from datalathe.plans.deliveries.serving import SalesModel, score_sales_export
from datalathe.runtime import checkpoint, new_scratch_path, create_local_df
from datalathe.sources.readers import resolve_table_path
from datalathe.sources.writers import write_reports

# Random forest hyperparameter grid: number of trees, maximum depth (0 is unlimited) and minimum rows per leaf.
FOREST_GRID = tuple(starmap(ForestSetting, product((100, 200), (3, 5, 0), (1, 2))))
DEFAULT_FOREST = ForestSetting(n_trees=150)


def _encode_folds(table: ModelTable, split_bounds: Sequence[SplitBounds]) -> list[Fold]:
    if table.holdout.train_end == 0:
        raise ValueError(
            "No rows are left for modelling: every series is shorter than its features need."
        )
    folds_df = expanding_folds(
        table.rows.withColumn("row_id", col(LINE_NUMBER_COLUMN).cast("long")),
        split_bounds,
    )
    return encode_folds(
        folds_df, len(split_bounds), table.numeric, table.categorical, keep=["row_id"]
    )


def _tune_hyperparameters(
    table: ModelTable, grid: Sequence[ForestSetting]
) -> tuple[GridResult, Fold]:
    """Run a grid search on expanding-window training folds. Return the result and the encoded holdout split."""
    *folds, holdout = _encode_folds(
        table, [*expanding_split_bounds(table.holdout.train_end), table.holdout]
    )
    return grid_search(folds, grid, forest_predictions, rmse), holdout


def _predict_holdout(model: Transformer, holdout: Fold) -> DataFrame:
    return model.transform(holdout.test).select("row_id", "label", "prediction")


def _forecast_trend(table: SalesTable, features_df: DataFrame) -> DataFrame:
    return trend_forecast(
        features_df, get_series_keys(table), table.date, "time_index", table.target
    )


def deliveries_ridge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression on the earlier deliveries and return predictions for the chronological holdout set."""
    table = ModelTable.of(read_clean_deliveries(spark, data_dir))
    if table.holdout.train_end == table.holdout.test_end:
        return create_local_df(
            spark, [], f"{LINE_NUMBER_COLUMN} bigint, actual double, predicted double"
        )
    (holdout,) = _encode_folds(table, [table.holdout])
    return _predict_holdout(fit_ridge(holdout.train), holdout).toDF(
        LINE_NUMBER_COLUMN, "actual", "predicted"
    )


def deliveries_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next four months or quarters with a separate trend model per dealer and vehicle model."""
    table = read_clean_deliveries(spark, data_dir)
    return _forecast_trend(table, add_report_features(table))


def deliveries_forest_tuning(
    spark: SparkSession, data_dir: str, grid: Sequence[ForestSetting] = FOREST_GRID
) -> DataFrame:
    """Tune a random forest with time-series cross-validation, then refit and evaluate the best on the holdout set."""
    search_result, holdout = _tune_hyperparameters(
        ModelTable.of(read_clean_deliveries(spark, data_dir)), grid
    )
    predictions_df = forest_predictions(
        holdout.train, holdout.test, [search_result.best]
    )
    holdout_metrics = (
        regression_metrics(predictions_df, "label", "prediction")
        .select("rmse", "mae")
        .first()
    )
    rows = []
    for params, fold_rmses in search_result.scores.items():
        is_best = params == search_result.best
        mean_rmse = fmean(fold_rmses) if fold_rmses else None
        rows.append(
            (
                *params,
                len(fold_rmses),
                fold_rmses,
                mean_rmse,
                is_best,
                *(holdout_metrics if is_best else (None, None)),
            )
        )
    schema = (
        "n_trees int, max_depth int, min_leaf int, n_folds int, fold_rmse array<double>, mean_rmse double, "
        "is_best boolean, holdout_rmse double, holdout_mae double"
    )
    return create_local_df(spark, rows, schema)


def study_sales_export(
    spark: SparkSession,
    paths: Sequence[str],
    output_dir: str | None = None,
    grid: Sequence[ForestSetting] = FOREST_GRID,
    date_forms: Sequence[str] = (),
    model_dir: str | None = None,
) -> DataFrame:
    """Clean the first sales export that exists in ``paths`` and rank three regressors on its last 20% of rows.

    Dates are parsed as yyyy-MM-dd unless ``date_forms`` is given. Also writes each column's fraction of numeric
    values, missing rates, correlations, the best model's holdout predictions and a four-period forecast. The best
    model and its preprocessing pipeline are saved to ``model_dir`` (by default ``model`` in the output directory)
    for use by ``score_sales_export``.
    """
    export_df = read_export(spark, paths)
    cleaned_table = clean_export(export_df, date_forms).checkpointed()
    table = ModelTable.of(cleaned_table)
    search_result, holdout = _tune_hyperparameters(table, grid)

    forest_predictions_df, forests = fit_forest_regressors(
        holdout.train, holdout.test, [DEFAULT_FOREST, search_result.best]
    )
    models = {
        "random_forest": forests[0],
        "tuned_forest": forests[1],
        "ridge": fit_ridge(holdout.train),
    }
    forest_predictions_df = forest_predictions_df.withColumn(
        "model", map_values("setting", dict(enumerate(models)))
    ).drop("setting")
    predictions_df = checkpoint(
        forest_predictions_df.union(
            _predict_holdout(models["ridge"], holdout).withColumn("model", lit("ridge"))
        )
    )
    training_mean = holdout.train.agg(avg("label")).first()[0]
    baseline_rmse = holdout.test.agg(rmse("label", lit(training_mean))).first()[0]

    metrics_df = regression_metrics(
        predictions_df, "label", "prediction", ["model"]
    ).select("model", "mae", "rmse", "r2")
    metrics_by_model = {model: metrics for model, *metrics in metrics_df.collect()}
    split_sizes = (
        table.holdout.train_end,
        table.holdout.test_end - table.holdout.train_end,
    )
    rows = [
        (
            model,
            *split_sizes,
            *metrics_by_model.get(model, (None, None, None)),
            baseline_rmse,
        )
        for model in models
    ]
    schema = "model string, train_rows bigint, test_rows bigint, mae double, rmse double, r2 double, mean_rmse double"
    leaderboard_df = compare_models(
        create_local_df(spark, rows, schema), "rmse", len(rows)
    )

    output_path = output_dir or new_scratch_path(spark, "deliveries-study")
    best_model_name = leaderboard_df.orderBy("place").first().model
    numeric_cols = numeric_columns(cleaned_table.rows.drop(LINE_NUMBER_COLUMN))
    last_train_row = table.rows.filter(
        col("row_index") == table.holdout.train_end - 1
    ).first()
    SalesModel(
        holdout.preprocessor.pipeline(spark, models[best_model_name]),
        name=best_model_name,
        columns=normalize_names(export_df).columns,
        numeric=numeric_cols,
        date_forms=date_forms,
        trained_until=(
            last_train_row[cleaned_table.date].isoformat(),
            last_train_row[LINE_NUMBER_COLUMN],
        ),
    ).save(spark, model_dir or f"{output_path}/model")

    best_predictions_df = predictions_df.filter(col("model") == best_model_name)
    reports = {
        "column_types": column_types(export_df),
        "missing_rates": missing_profile(cleaned_table.rows),
        "correlations": target_correlations(
            cleaned_table.rows, numeric_cols, cleaned_table.target
        ),
        "leaderboard": leaderboard_df,
        "holdout_predictions": best_predictions_df.withColumnsRenamed(
            {"row_id": LINE_NUMBER_COLUMN, "label": "actual"}
        ),
        "forecast": _forecast_trend(cleaned_table, table.rows),
    }
    write_reports(spark, output_path, reports)
    return leaderboard_df


def deliveries_regression_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Sequence[ForestSetting] = FOREST_GRID,
) -> DataFrame:
    """Return a leaderboard of ridge, default forest and tuned forest models for the deliveries in ``data_dir``."""
    return study_sales_export(
        spark,
        [resolve_table_path(spark, data_dir, "vehicle_deliveries")],
        output_dir,
        grid,
    )


def deliveries_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Sequence[ForestSetting] = FOREST_GRID,
) -> DataFrame:
    """Run the regression study on the deliveries in ``data_dir``, then score all rows with the saved best model."""
    output_path = output_dir or new_scratch_path(spark, "deliveries")
    deliveries_regression_study(spark, data_dir, output_path, grid)
    export_path = resolve_table_path(spark, data_dir, "vehicle_deliveries")
    return score_sales_export(
        spark, f"{output_path}/model", [export_path], f"{output_path}/scores"
    )
