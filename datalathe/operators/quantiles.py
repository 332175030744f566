"""Compute exact quantiles without buffering a whole column in one aggregator.

The built-in ``percentile`` keeps every distinct value of a group in one task. This module counts the
distinct values first, ranks them by range partition, and collects only the values adjacent to each quantile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from datalathe.functions.columns import ColumnLike
from datalathe.functions.numeric import finite_or_null
from datalathe.operators.ordering import add_running_aggregates


def count_finite_values(
    df: DataFrame,
    value: ColumnLike,
    keys: Sequence[str] = (),
    weight: ColumnLike | None = None,
) -> DataFrame:
    """Return each group's distinct finite values as the double column ``value``, with their counts in ``copies``.

    For pre-aggregated input, ``weight`` is the number of observations each row represents.
    """
    frequency = count("*") if weight is None else F.sum(weight)
    counts = df.groupBy(*keys, finite_or_null(value).cast("double").alias("value")).agg(
        frequency.alias("copies")
    )
    return counts.filter(col("value").isNotNull())


def rank_finite_values(
    df: DataFrame,
    value: ColumnLike,
    keys: Sequence[str] = (),
    weight: ColumnLike | None = None,
) -> DataFrame:
    """Extend ``count_finite_values`` with the observation count ``below`` each value and the group's statistics.

    The group statistics are the observation count ``n`` and the ``mean``.
    """
    counts = count_finite_values(df, value, keys, weight)
    group_aggs = {"n": ("sum", "copies"), "mean": ("sum", col("copies") * col("value"))}
    ranked = add_running_aggregates(
        counts, ["value"], keys, before={"below": ("sum", "copies")}, overall=group_aggs
    )
    return ranked.withColumns(
        {"below": coalesce("below", lit(0)), "mean": col("mean") / col("n")}
    )


def _is_near_quantile(parts: int) -> Column:
    """Check whether any quantile position ``i * (n - 1) / parts`` is less than one rank from the value's rank range."""
    last_quantile = (
        f"least({parts}, ((below + copies) * {parts} - 1) div greatest(n - 1, 1))"
    )
    return expr(f"{last_quantile} * (n - 1) > (below - 1) * {parts}")


def _interpolate_quantiles(parts: int) -> Column:
    """Return an array of linearly interpolated quantiles.

    Positions use integer arithmetic, so a quantile that falls on a rank returns exactly that rank's value.
    """

    def value_at(rank: Column) -> Column:
        return array_max(F.filter("marks", lambda entry: entry["below"] <= rank))[
            "value"
        ]

    def quantile_at(index: Column) -> Column:
        scaled_position = index * (col("n") - 1)
        rank = call_function("div", scaled_position, lit(parts))
        lower = value_at(rank)
        return lower + (value_at(rank + 1) - lower) * (scaled_position % parts) / parts

    return transform(sequence(lit(0), lit(parts)), quantile_at)


def summarize_distribution(
    df: DataFrame,
    value: ColumnLike,
    parts: int = 4,
    keys: Sequence[str] = (),
    weight: ColumnLike | None = None,
) -> DataFrame:
    """Compute ``n``, ``mean``, ``sum_of_squares`` about the mean, and ``edges`` for each group with a finite value.

    ``edges`` holds the ``parts + 1`` exact, linearly interpolated quantiles that divide the values into
    equal-frequency bins, including the minimum and maximum.
    """
    deviation = col("value") - col("mean")
    is_constant = count("*") == 1
    summary = (
        rank_finite_values(df, value, keys, weight)
        .groupBy(*keys)
        .agg(
            F.max("n").alias("n"),
            when(is_constant, F.max("value")).otherwise(F.max("mean")).alias("mean"),
            when(is_constant, 0.0)
            .otherwise(F.sum(col("copies") * deviation * deviation))
            .alias("sum_of_squares"),
            collect_list(
                when(_is_near_quantile(parts), struct("below", "value"))
            ).alias("marks"),
        )
        .filter(col("n") > 0)
    )
    return summary.select(
        *keys,
        "n",
        "mean",
        "sum_of_squares",
        _interpolate_quantiles(parts).alias("edges"),
    )


def quantile_edges(df: DataFrame, value: ColumnLike, parts: int) -> list[float] | None:
    """Return the quantile ``edges`` of an entire column, or ``None`` if it has no finite values."""
    summary = summarize_distribution(df, value, parts).select("edges").first()
    return summary.edges if summary else None
