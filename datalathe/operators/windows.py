"""Window functions for lags, rolling statistics and row-over-row changes in ordered series."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    sqrt,
    stddev_samp,
    when,
)
from pyspark.sql.types import IntegralType

from datalathe.functions.columns import ColumnLike, as_column
from datalathe.functions.numeric import safe_divide
from datalathe.operators.ordering import row_index

BLOCK_ROWS = 2048
_MAX_SAFE_FRAME_SUM = 10**8


def lags(
    value: ColumnLike, offsets: Sequence[int], window: WindowSpec
) -> dict[str, Column]:
    """Return a ``lag_K`` column for each offset K, holding the value K rows earlier."""
    return {f"lag_{offset}": lag(value, offset).over(window) for offset in offsets}


def _rolling(
    aggregate: Column,
    value: ColumnLike,
    window_size: int,
    min_periods: int | None,
    window: WindowSpec,
) -> Column:
    frame = window.rowsBetween(-window_size, -1)
    return when(
        count(value).over(frame) >= (min_periods or window_size), aggregate.over(frame)
    )


def rolling_mean(
    value: ColumnLike,
    window_size: int,
    window: WindowSpec,
    min_periods: int | None = None,
) -> Column:
    """Return the mean of the preceding ``window_size`` rows, excluding the current row.

    The result is null unless at least ``min_periods`` values (by default ``window_size``) are non-null.
    """
    return _rolling(avg(value), value, window_size, min_periods, window)


def rolling_std(
    value: ColumnLike,
    window_size: int,
    window: WindowSpec,
    min_periods: int | None = None,
) -> Column:
    """Return the sample standard deviation over the same frame as ``rolling_mean``."""
    return _rolling(stddev_samp(value), value, window_size, min_periods, window)


def add_rolling_moments(
    df: DataFrame,
    value_col: str,
    min_periods: Mapping[int, int],
    window: WindowSpec,
    max_value: int | None = None,
) -> DataFrame:
    """Add ``roll_mean_W`` and ``roll_std_W`` for each window size W in ``min_periods``.

    Spark re-aggregates a sliding frame for every row. For integer columns, frame totals are computed as
    differences of exact cumulative sums instead, so a 365-row frame costs no more than a 7-row one. Squares
    are summed as decimals, or as faster 64-bit integers if ``max_value`` rules out overflow.
    """
    if not isinstance(df.schema[value_col].dataType, IntegralType):
        means = {
            f"roll_mean_{size}": rolling_mean(value_col, size, window, min_count)
            for size, min_count in min_periods.items()
        }
        stds = {
            f"roll_std_{size}": rolling_std(value_col, size, window, min_count)
            for size, min_count in min_periods.items()
        }
        return df.withColumns(means | stds)

    sum_type = (
        "bigint"
        if max_value is not None and max_value * max(min_periods) <= _MAX_SAFE_FRAME_SUM
        else "decimal(19,0)"
    )
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    aggregates = {
        "_n": count(value_col),
        "_sum": F.sum(value_col),
        "_squares": F.sum(col(value_col).cast(sum_type) * col(value_col)),
    }
    frame_totals = {
        f"{name}_{size}": col(name) - coalesce(lag(name, size).over(window), lit(0))
        for size in min_periods
        for name in aggregates
    }
    means, stds = {}, {}
    for size, min_count in min_periods.items():
        n, total, sum_squares = (col(f"{name}_{size}") for name in aggregates)
        variance = safe_divide(
            (n * sum_squares - total.cast(sum_type) * total).cast("double"), n * (n - 1)
        )
        means[f"roll_mean_{size}"] = when(n >= min_count, safe_divide(total, n))
        stds[f"roll_std_{size}"] = when(n >= min_count, sqrt(variance))
    totals_df = df.withColumns(
        {
            name: aggregate.over(preceding_frame)
            for name, aggregate in aggregates.items()
        }
    ).withColumns(frame_totals)
    return totals_df.withColumns(means | stds).drop(*aggregates, *frame_totals)


def trend_ratio(short_size: int = 7, long_size: int = 28) -> Column:
    """Return the ratio of the short rolling mean to the long one. A value above 1 indicates an upward trend."""
    return safe_divide(f"roll_mean_{short_size}", f"roll_mean_{long_size}")


def difference(value: ColumnLike, window: WindowSpec) -> Column:
    """Return the current value minus the previous row's value."""
    return as_column(value) - lag(value).over(window)


def pct_change(value: ColumnLike, window: WindowSpec, shift: int = 0) -> Column:
    """Return the fractional change from the previous row, or null if the previous value is zero.

    ``shift=1`` lags the result by one row, which excludes the current row's value.
    """
    current, previous = (
        lag(value, offset).over(window) for offset in (shift, shift + 1)
    )
    return safe_divide(current - previous, previous)


def add_trailing_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    max_lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    index_col: str = "row_index",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add window columns that look back at most ``max_lookback`` rows, over series of any length.

    Each series is numbered in ``index_col`` and split into blocks. Each block also includes the last
    ``max_lookback`` rows of the previous one, so a long series is distributed across many tasks while giving
    the same result as a single window.
    """
    block_size = max(block_rows, max_lookback)
    block_id = expr(f"{index_col} div {block_size}")
    target_blocks = when(
        col(index_col) % block_size >= block_size - max_lookback,
        array(block_id, block_id + 1),
    ).otherwise(array(block_id))
    blocks_df = row_index(df, order_by, keys, index_col).withColumn(
        "_block", explode(target_blocks)
    )
    windowed_df = blocks_df.withColumns(
        dict(build_columns(Window.partitionBy(*keys, "_block").orderBy(index_col)))
    )
    return windowed_df.filter(col("_block") == block_id).drop("_block")
