"""Demand planning forecasts: prediction intervals for safety stock and hierarchical reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    percentile,
    when,
)

from datalathe.operators.hierarchy import reconcile
from datalathe.operators.joins import join_group_values, join_target
from datalathe.operators.panel import recent_values, recursive_forecast
from datalathe.operators.reshape import union_by_name
from datalathe.plans.demand.forecasting import VALID_FROM, VALID_TO, linear_rule
from datalathe.plans.demand.history import (
    DEMAND_PANEL,
    HORIZON_DAYS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    get_current_sales,
    get_date_range,
    read_history,
)
from datalathe.runtime import checkpoint, map_concurrently, new_scratch_path
from datalathe.sources.writers import publish, write_csv, write_parquet

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# Backtest origins, in days before the forecast origin: four weeks, one horizon and one year.
BACKTEST_OFFSET_DAYS = (28, HORIZON_DAYS, 364)
_MIN_ERROR_SAMPLES = 200
_SUM_TOLERANCE = 1e-9


def _forecast_recursively(sales: DataFrame, origin: dt.date) -> DataFrame:
    series = recent_values(
        sales.filter(col("sale_date") <= lit(origin)), DEMAND_PANEL, origin
    )
    return recursive_forecast(series, DEMAND_PANEL, linear_rule(), origin, HORIZON_DAYS)


def forecast_quantiles(sales: DataFrame, origin: dt.date) -> DataFrame:
    """Forecast ``QUANTILES`` for each series and day of the horizon, using only sales up to ``origin``.

    The linear rule is backtested from earlier origins, and its relative errors are bucketed across all series by
    forecast magnitude and horizon month. Each bucket's error quantiles are then applied to the current forecast.
    Buckets with too few samples fall back to the global error quantiles.
    """
    observed = sales.filter(col("sale_date") <= lit(origin)).dropna(subset=["sales"])
    backtests = union_by_name(
        _forecast_recursively(observed, origin - dt.timedelta(days))
        for days in BACKTEST_OFFSET_DAYS
    )
    bucket_cols = {
        "size": floor(log2(1 + col("forecast"))),
        "month": floor((col("step") - 1) / 30),
    }
    # An exact percentile holds every distinct value in memory, so round the errors to bound their cardinality.
    error = F.round(log1p(greatest("sales", lit(0))) - log1p("forecast"), 2)
    backtest_errors = backtests.join(observed, SERIES_DAY_KEYS).withColumns(
        {**bucket_cols, "error": error}
    )
    error_counts = checkpoint(backtest_errors.groupBy(*bucket_cols, "error").count())
    error_quantiles = percentile("error", list(QUANTILES.values()), col("count"))
    by_bucket = error_counts.groupBy(*bucket_cols).agg(
        when(F.sum("count") >= _MIN_ERROR_SAMPLES, error_quantiles).alias("own")
    )

    forecasts = join_group_values(
        _forecast_recursively(observed, origin).withColumns(bucket_cols),
        by_bucket,
        list(bucket_cols),
    )
    forecasts = join_group_values(
        forecasts, error_counts.agg(error_quantiles.alias("overall")), []
    )

    def quantile_col(index: int) -> Column:
        log_offset = coalesce(col("own")[index], col("overall")[index], lit(0.0))
        return greatest(expm1(log1p("forecast") + log_offset), lit(0.0))

    return forecasts.select(
        *SERIES_DAY_KEYS,
        *(quantile_col(i).alias(name) for i, name in enumerate(QUANTILES)),
    )


def evaluate_intervals(forecasts: DataFrame) -> DataFrame:
    """Return one row with the ``actual`` count, the shares below and above the interval, and the mean pinball loss."""
    actual = col("actual")
    losses = (
        greatest(q * (actual - col(name)), (q - 1) * (actual - col(name)))
        for name, q in QUANTILES.items()
    )
    return forecasts.agg(
        count(actual).alias("n"),
        avg((actual < col("p10")).cast("int")).alias("share_below"),
        avg((actual > col("p90")).cast("int")).alias("share_above"),
        avg(sum(losses) / len(QUANTILES)).alias("pinball_loss"),
    )


def demand_forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backtest_from: dt.date = VALID_FROM,
) -> DataFrame:
    """Forecast the 10%, 50% and 90% quantiles of each series over 90 days, for a ``future`` and a ``backtest`` run.

    Writes the future quantiles as Parquet, and the backtest's coverage and pinball loss as a CSV report.
    """
    output_path = output_dir or new_scratch_path(spark, "demand-intervals")
    history = read_history(spark, data_dir)
    sales = checkpoint(get_current_sales(history))
    origins = {
        "backtest": backtest_from - dt.timedelta(1),
        "future": get_date_range(history)[1] or VALID_TO,
    }

    def run_forecast(run_name: str) -> DataFrame:
        forecasts = join_target(
            forecast_quantiles(sales, origins[run_name]),
            sales,
            SERIES_DAY_KEYS,
            "sales",
        )
        return checkpoint(
            forecasts.select(lit(run_name).alias("run"), "*").withColumnRenamed(
                "sales", "actual"
            )
        )

    backtest, future = map_concurrently(spark, run_forecast, origins)
    write_parquet(future.drop("run", "actual"), f"{output_path}/quantiles")
    write_csv(evaluate_intervals(backtest), f"{output_path}/backtest")
    return backtest.union(future)


def _aggregate_totals(rows: DataFrame, value_col: str) -> DataFrame:
    """Return daily totals per store and per item, with the rolled-up key set to null."""
    grouped = rows.groupingSets(
        [[key, "sale_date"] for key in SERIES_KEYS], *SERIES_DAY_KEYS
    )
    return grouped.agg(F.sum(value_col).alias(value_col))


def _check_totals(forecasts: DataFrame) -> None:
    is_series = col("level") == "series"
    negated_totals = forecasts.filter(~is_series).select(
        *SERIES_DAY_KEYS, -col("forecast")
    )
    grouped = (
        _aggregate_totals(forecasts.filter(is_series), "forecast")
        .union(negated_totals)
        .groupBy(*SERIES_DAY_KEYS)
    )
    relative_diffs = grouped.agg(
        (F.abs(F.sum("forecast")) / (1 + F.max("forecast"))).alias("gap")
    )
    if mismatch := relative_diffs.filter(col("gap") > _SUM_TOLERANCE).first():
        raise RuntimeError(
            f"A reconciled total is not the sum of its series: {mismatch.asDict()}"
        )


def demand_hierarchy_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast series, stores and items separately for 90 days, and reconcile them so that all totals add up."""
    history = read_history(spark, data_dir)
    sales = checkpoint(get_current_sales(history))
    base = _forecast_recursively(
        sales.union(_aggregate_totals(sales, "sales")),
        get_date_range(history)[1] or VALID_TO,
    )
    reconciled = reconcile(
        base.select(*SERIES_DAY_KEYS, col("forecast").alias("base_forecast")),
        SERIES_KEYS,
        "sale_date",
    )
    level = (
        when(col("item").isNull(), "store")
        .when(col("store").isNull(), "item")
        .otherwise("series")
    )
    forecasts = checkpoint(reconciled.select(level.alias("level"), "*"))
    _check_totals(forecasts)
    return publish(forecasts, output_dir or new_scratch_path(spark, "demand-hierarchy"))
