"""Compute totals and seasonal profiles for daily panel data. Profiles are rolled up from the daily totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    month,
    weekday,
)

from datalathe.functions.numeric import safe_divide
from datalathe.runtime import collect_at_most

MAX_PIVOT_COLUMNS = 10_000


def daily_totals(
    df: DataFrame, date: str, value: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each day's ``n_rows``, non-null count ``n_values`` and ``total``, which is 0 if all values are null."""
    return df.groupBy(*keys, date).agg(
        count("*").alias("n_rows"),
        count(value).alias("n_values"),
        coalesce(F.sum(value), lit(0)).alias("total"),
    )


def _seasonal_mean(daily: DataFrame, season: Column) -> DataFrame:
    return daily.groupBy(season).agg(
        safe_divide(F.sum("total"), F.sum("n_values")).alias("mean")
    )


def weekday_profile(daily: DataFrame, date: str) -> DataFrame:
    """Compute the mean value per ``weekday`` (Monday is 0) from ``daily_totals``."""
    return _seasonal_mean(daily, weekday(date).alias("weekday"))


def month_profile(daily: DataFrame, date: str) -> DataFrame:
    """Compute the mean value per calendar ``month`` across all years from ``daily_totals``."""
    return _seasonal_mean(daily, month(date).alias("month"))


def series_profile(
    df: DataFrame, keys: Sequence[str], date: str, value: str
) -> DataFrame:
    """Compute ``n_rows``, ``n_missing``, ``first_date``, ``last_date`` and the ``mean`` value for each series."""
    return df.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        count_if(col(value).isNull()).alias("n_missing"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        avg(value).alias("mean"),
    )


def panel_summary(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up ``series_profile`` to one row: row counts, date range, ``n_series`` and distinct counts ``n_<key>``."""
    return series.agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        coalesce(F.sum("n_missing"), lit(0)).alias("n_missing"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        count("*").alias("n_series"),
        *(count_distinct(key).alias(f"n_{key}") for key in keys),
    )


def pivot_mean(df: DataFrame, row: str, column: str, value: str) -> DataFrame:
    """Build a pivot table of means with one column per distinct value of ``column``.

    Use ``series_profile`` for the long-format equivalent, which has no cardinality limit.
    """
    headers = collect_at_most(
        df.select(column).dropna().distinct(), MAX_PIVOT_COLUMNS, "pivot columns"
    )
    return (
        df.groupBy(row)
        .pivot(column, sorted(header for (header,) in headers))
        .agg(avg(value))
    )
