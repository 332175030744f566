"""Hierarchical forecast reconciliation: make series forecasts coherent with separate forecasts of their totals."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    when,
)

from datalathe.operators.reshape import union_by_name
from datalathe.runtime import checkpoint, get_shuffle_partitions

# Maximum number of nodes per date that can be reconciled in a single task.
TASK_NODES = 1_000_000


def _reconcile_date(
    nodes: pa.Table, keys: Sequence[str], n_iterations: int
) -> pa.Table:
    """Run all iterations for the nodes of one date, and populate their ``n_series`` and ``forecast``."""
    nodes = nodes.sort_by([(key, "ascending") for key in keys])
    base = nodes["base_forecast"].to_numpy()
    n = nodes.num_rows
    is_series = np.logical_and(*(nodes[key].is_valid().to_numpy() for key in keys))
    series_idx = np.flatnonzero(is_series)
    total_idx = np.flatnonzero(~is_series)
    parent_idx = [
        total_idx[
            pc.index_in(
                nodes[key].take(series_idx), nodes[key].take(total_idx)
            ).to_numpy()
        ]
        for key in keys
    ]
    node_idx = np.concatenate([series_idx, *parent_idx])
    n_series = np.bincount(node_idx, minlength=n)
    adjustments = np.zeros(n)
    for _ in range(n_iterations + 1):
        series_forecast = np.maximum(
            base[series_idx] - adjustments[parent_idx[0]] - adjustments[parent_idx[1]],
            0,
        )
        forecast = np.bincount(node_idx, np.tile(series_forecast, 3), n)
        adjustments = (adjustments + (forecast - base) / np.maximum(n_series, 1)) / 2
    results = {"n_series": n_series, "forecast": forecast}
    return pa.table(
        {name: results.get(name, nodes[name]) for name in nodes.column_names}
    )


def reconcile(
    base: DataFrame, keys: Sequence[str], date: str, tolerance: float = 0.005
) -> DataFrame:
    """Add ``n_series`` and the reconciled ``forecast`` to rows with two keys, a date and ``base_forecast``.

    A row with both keys is a bottom-level series, and a row with a null key is the total over that key. For each date
    the forecasts minimise the sum of ``(forecast - base_forecast) ** 2 / n_series``, subject to being non-negative
    and every total equalling the sum of its series. Both totals of every series must be present.

    At the optimum, a series equals its base forecast minus the adjustments (``pull``) of its two totals, clipped at 0,
    and a total's adjustment is its residual per series. Only the adjustments are iterated: moving them halfway to the
    residuals at least halves their error, so the number of iterations needed for ``tolerance`` is known in advance.

    Dates are independent, so the data is partitioned by date in one shuffle and each date is solved within a task.
    If any date has more than ``TASK_NODES`` nodes, each iteration joins the adjustments to the series instead, so
    that no task has to hold a whole date.
    """
    first_key, second_key = keys
    is_series = col(first_key).isNotNull() & col(second_key).isNotNull()
    base = checkpoint(base)

    def build_total_key(key: str) -> Column:
        return struct(
            *(when(lit(name == key), col(name)).alias(name) for name in keys), date
        )

    def apply_adjustments(adjustments: DataFrame | None) -> DataFrame:
        series = base.filter(is_series).withColumn("forecast", col("base_forecast"))
        for key in keys:
            series = series.withColumn("total", build_total_key(key))
            series = (
                series.withColumn("pull", lit(0.0))
                if adjustments is None
                else series.join(adjustments, "total", "left")
            )
            series = series.withColumn("forecast", col("forecast") - col("pull"))
            series = series.withColumn(f"by_{key}", struct("total", "pull")).drop(
                "total", "pull"
            )
        return series.withColumn("forecast", greatest("forecast", lit(0.0)))

    def aggregate_totals(series: DataFrame) -> DataFrame:
        contributions = series.select(
            inline(array(*(f"by_{key}" for key in keys))), "forecast"
        )
        base_totals = base.filter(~is_series).select(
            struct(*keys, date).alias("total"), "base_forecast"
        )
        sums = (F.sum(name).alias(name) for name in ("base_forecast", "forecast"))
        by_total = union_by_name([contributions, base_totals]).groupBy("total")
        return by_total.agg(
            count("forecast").alias("n_series"), F.max("pull").alias("pull"), *sums
        )

    residual = (col("forecast") - col("base_forecast")) / col("n_series")
    series = apply_adjustments(None)
    error_bounds = (
        aggregate_totals(series)
        .groupBy(col("total")[date])
        .agg(
            sqrt(2 * F.max("n_series") * F.sum(col("n_series") * residual**2)).alias(
                "bound"
            )
        )
    )
    max_error = error_bounds.agg(F.max("bound")).first()[0] or tolerance
    n_iterations = max(0, math.ceil(math.log2(max_error / tolerance)))
    value_columns = ("n_series", "base_forecast", "forecast")
    if base.groupBy(date).count().filter(col("count") > TASK_NODES).isEmpty():
        placeholders = {
            "n_series": lit(None).cast("long"),
            "forecast": lit(None).cast("double"),
        }
        nodes = (
            base.repartition(get_shuffle_partitions(base), date)
            .withColumns(placeholders)
            .select(*keys, date, *value_columns)
        )
        schema = nodes.schema.toNullable()
        return nodes.groupBy(date).applyInArrow(
            lambda rows: _reconcile_date(rows, keys, n_iterations), schema
        )

    for _ in range(n_iterations):
        adjustments = aggregate_totals(series).select(
            "total", ((col("pull") + residual) / 2).alias("pull")
        )
        # Use a sort-merge join, since broadcasts from this many iterations would accumulate in memory.
        series = apply_adjustments(checkpoint(adjustments).hint("merge"))
    bottom_level = series.withColumn("n_series", lit(1).cast("long")).select(
        *keys, date, *value_columns
    )
    return bottom_level.union(
        aggregate_totals(series).select("total.*", *value_columns)
    )
