"""Run hypothesis tests on all groups of a DataFrame at once. P-values are computed from Spark aggregates."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    sort_array,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import DateType

from datalathe.functions.distributions import (
    kolmogorov_sf,
    normal_cdf,
    student_t_p_value,
    unit_root_p_value,
)
from datalathe.functions.numeric import finite_or_null, safe_divide
from datalathe.operators.batches import map_batches
from datalathe.operators.cleaning import drop_missing
from datalathe.operators.joins import join_group_values
from datalathe.operators.profiling import pearson_r, is_non_constant
from datalathe.operators.quantiles import rank_finite_values
from datalathe.runtime import get_shuffle_partitions

ALPHA = 0.05
# Asymptotic 5% critical value of the Dickey-Fuller statistic with a constant term.
UNIT_ROOT_CRITICAL_VALUE = -2.8616
MIN_SERIES_LENGTH = 30
_RANK_TOLERANCE = 1e-10


def t_test(
    df: DataFrame,
    column: str,
    mu: float | Column,
    keys: Sequence[str] = (),
    alternative: Literal["two-sided", "greater", "less"] = "two-sided",
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a one-sample t-test of each group's mean against ``mu``. Constant groups get null test results."""
    moments = (
        drop_missing(df, [column])
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            avg(column).alias("mean"),
            (stddev_samp(column) * is_non_constant(column).cast("double")).alias("std"),
        )
    )
    results = moments.withColumn(
        "t_stat", safe_divide((col("mean") - mu) * sqrt("n"), "std")
    )
    results = results.withColumn("p_value", student_t_p_value("t_stat", col("n") - 1))
    if alternative != "two-sided":
        matches_alternative = {"greater": col("t_stat") > 0, "less": col("t_stat") < 0}[
            alternative
        ]
        tail_prob = col("p_value") / 2
        results = results.withColumn(
            "p_value", when(matches_alternative, tail_prob).otherwise(1 - tail_prob)
        )
    return results.withColumn("significant", col("p_value") < alpha)


def pearson_test(df: DataFrame, x: str, y: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute each group's correlation ``r`` and two-sided ``p_value`` over the ``n`` rows that have both values."""
    n, r = col("n"), col("r")
    correlations = (
        drop_missing(df, [x, y])
        .groupBy(*keys)
        .agg(count("*").alias("n"), when(count("*") >= 3, pearson_r(x, y)).alias("r"))
    )
    t_stat = when(F.abs(r) == 1, math.inf).otherwise(
        r * sqrt(safe_divide(n - 2, 1 - r * r))
    )
    return correlations.withColumn("p_value", student_t_p_value(t_stat, n - 2))


def ks_normal(
    df: DataFrame,
    column: str,
    keys: Sequence[str] = (),
    mean: float | None = None,
    std: float | None = None,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a two-sided Kolmogorov-Smirnov test of each group against a normal distribution.

    The p-value is asymptotic. ``mean`` and ``std`` default to the group's mean and population standard
    deviation. Groups whose ``std`` is not positive are excluded.
    """
    values = df.select(*keys, finite_or_null(column).cast("double").alias("value"))
    group_std = when(is_non_constant("value"), stddev_pop("value"))
    params = values.groupBy(*keys).agg(
        (avg("value") if mean is None else F.max(lit(float(mean)))).alias("mean"),
        (group_std if std is None else F.max(lit(float(std)))).alias("std"),
    )
    ecdf = join_group_values(
        rank_finite_values(values, "value", keys).drop("mean"), params, keys
    ).filter(col("std") > 0)
    ecdf = ecdf.withColumn(
        "z", safe_divide(col("value") - col("mean"), "std")
    ).withColumn("cdf", normal_cdf("z"))
    n = col("n")
    n_below = col("below")
    cdf = col("cdf")
    distance = greatest((n_below + col("copies")) / n - cdf, cdf - n_below / n)
    results = ecdf.groupBy(*keys, "n", "mean", "std").agg(
        F.max(distance).alias("d_stat")
    )
    results = results.withColumn("p_value", kolmogorov_sf(sqrt(n) * col("d_stat")))
    return results.withColumn("looks_normal", col("p_value") > alpha)


def _adf_qr_factor(values: np.ndarray, lags: int) -> np.ndarray:
    """Return the R factor from the QR decomposition of the ADF regression matrix.

    The columns are the constant, the lagged level, ``lags`` lagged differences and the current difference.
    """
    diffs = np.lib.stride_tricks.sliding_window_view(np.diff(values), lags + 1)[:, ::-1]
    lagged_level = values[lags:-1] - values[lags:-1].mean()
    return np.linalg.qr(
        np.column_stack([np.ones(len(diffs)), lagged_level, diffs[:, 1:], diffs[:, 0]]),
        "r",
    )


def _dickey_fuller(
    values: np.ndarray, max_lag: int | None
) -> tuple[int | None, float | None]:
    """Return the lag order with the lowest AIC and its ADF statistic.

    A single QR decomposition gives the residual sum of squares for every lag order.
    """
    lag_limit = (
        math.ceil(12 * (len(values) / 100) ** 0.25)
        if max_lag is None
        else min(max_lag, len(values) // 2 - 2)
    )
    r_factor = _adf_qr_factor(values, lag_limit)
    if np.any(
        np.abs(np.diag(r_factor)) <= _RANK_TOLERANCE * np.linalg.norm(r_factor, axis=0)
    ):
        return None, None
    rss = np.cumsum(r_factor[::-1, -1] ** 2)[::-1][2:]
    lags = int(
        np.argmin(
            (len(values) - 1 - lag_limit) * np.log(rss) + 2 * np.arange(lag_limit + 1)
        )
    )

    r_factor = _adf_qr_factor(values, lags)
    weights = np.linalg.inv(r_factor[:-1, :-1])[1]
    residual_std = abs(r_factor[-1, -1]) / math.sqrt(len(values) - 2 * lags - 3)
    return lags, float(
        weights @ r_factor[:-1, -1] / (residual_std * np.linalg.norm(weights))
    )


def adf_test(
    df: DataFrame,
    value: str,
    date: str,
    keys: Sequence[str] = (),
    max_lag: int | None = None,
) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each series (form ``level``) and its differences (form ``difference``).

    Each series is collected into one array, whose size is bounded because there is one row per day.
    Missing days are skipped, so the remaining observations are treated as consecutive. Forms shorter than
    ``MIN_SERIES_LENGTH`` are excluded, and degenerate regressions return nulls.
    """
    if not isinstance(df.schema[date].dataType, DateType):
        raise TypeError(f"{date} must be a date column.")
    daily = drop_missing(df.select(*keys, date, value), [date, value])
    if keys:
        daily = daily.repartition(get_shuffle_partitions(df), *keys)
    ordered = sort_array(
        collect_list(struct(date, col(value).cast("double").alias("value")))
    )
    series = daily.groupBy(*keys).agg(ordered["value"].alias("values"))
    result_type = pa.struct(
        {
            "form": pa.string(),
            "n": pa.int64(),
            "lags": pa.int32(),
            "adf_stat": pa.float64(),
        }
    )

    def run_adf(levels: np.ndarray) -> list[tuple]:
        forms = {"level": levels, "difference": np.diff(levels)}
        return [
            (form, len(x), *_dickey_fuller(x, max_lag))
            for form, x in forms.items()
            if len(x) >= MIN_SERIES_LENGTH
        ]

    def run_adf_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            pa.array(
                [run_adf(row.values.to_numpy()) for row in batch["values"]],
                pa.list_(result_type),
            )
        ]

    schema = "tests array<struct<form: string, n: bigint, lags: int, adf_stat: double>>"
    results = map_batches(series, run_adf_batch, schema, keep=keys).select(
        *keys, inline("tests")
    )
    stationary = col("adf_stat") < UNIT_ROOT_CRITICAL_VALUE
    return results.withColumns(
        {"p_value": unit_root_p_value("adf_stat"), "stationary": stationary}
    )
