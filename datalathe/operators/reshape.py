"""Reshape DataFrames: date gap filling, pivoting and unpivoting, unions and id reconciliation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    raise_error,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from datalathe.functions.columns import ColumnLike, as_column


def fill_missing_dates(
    df: DataFrame,
    keys: Sequence[str],
    date: str,
    start: Column | None = None,
    end: Column | None = None,
) -> DataFrame:
    """Return one row per series and day from ``start`` to ``end``, which default to each series' own date range.

    Added rows have null values rather than zeros, and ``observed`` set to false. Each row is exploded into
    the days up to the next row, so no join is needed and the result stays partitioned by series. Duplicate
    rows for the same series and day fail the job.
    """
    window = Window.partitionBy(*keys).orderBy(date)
    day, next_date = col(date), col("_next")
    duplicate_error = raise_error(
        lit(f"Several rows share one ({', '.join([*keys, date])}).")
    )
    first_day = day
    last_day = when(next_date == day, duplicate_error).otherwise(date_sub(next_date, 1))
    if start is not None:
        first_day = when(col("_number") == 1, start).otherwise(greatest(day, start))
    last_day = coalesce(last_day, day) if end is None else least(last_day, end)

    with_next = df.withColumns(
        {"_next": lead(date).over(window), "_number": row_number().over(window)}
    )
    with_bounds = with_next.withColumns(
        {"_first": unix_date(first_day), "_last": unix_date(last_day)}
    )
    day_range = when(col("_first") <= col("_last"), sequence("_first", "_last"))
    exploded = with_bounds.withColumn("_day", explode(day_range))
    observed = col("_day") == unix_date(day)
    values = [
        when(observed, col(name)).alias(name)
        for name in df.columns
        if name not in (*keys, date)
    ]
    return exploded.select(
        *keys,
        date_from_unix_date("_day").alias(date),
        *values,
        observed.alias("observed"),
    )


def to_wide(
    df: DataFrame, index: Sequence[str], key: ColumnLike, value: str, names: Mapping
) -> DataFrame:
    """Pivot ``value`` into one column per entry of ``names`` (key value to column name), without aggregating.

    Multiple rows for the same output cell fail the job.
    """
    duplicate_error = raise_error(
        lit(f"Several rows hold {value} for one cell of the wide table.")
    )

    def pivot_column(key_value) -> Column:
        matches_key = col("_key") == key_value
        return when(count_if(matches_key) > 1, duplicate_error).otherwise(
            F.max(when(matches_key, col(value)))
        )

    pivot_columns = [
        pivot_column(key_value).alias(name) for key_value, name in names.items()
    ]
    # A group has at most one row per column, so partial aggregation before the shuffle would only widen the rows.
    return (
        df.repartition(*index)
        .withColumn("_key", as_column(key))
        .groupBy(*index)
        .agg(*pivot_columns)
    )


def to_long(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    key: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot to one row per id and column, keeping missing values."""
    return df.unpivot(
        [as_column(name) for name in ids],
        [as_column(name) for name in columns],
        key,
        value,
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct value combinations of ``columns``."""
    return df.select(*columns).distinct()


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def reconcile_ids(
    result: DataFrame, expected: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ids with fewer (``missing``) or more (``surplus``) rows than expected, and the difference ``n``."""
    signed = result.select(*keys, lit(1).alias("n")).unionByName(
        expected.select(*keys, lit(-1).alias("n"))
    )
    mismatches = signed.groupBy(*keys).agg(F.sum("n").alias("n")).filter(col("n") != 0)
    issue = when(col("n") > 0, "surplus").otherwise("missing")
    return mismatches.select(*keys, issue.alias("issue"), F.abs("n").alias("n"))


def get_latest_records(
    versions: DataFrame,
    keys: Sequence[str],
    key_filter: DataFrame | None = None,
    order: str = "batch_no",
) -> DataFrame:
    """Return the row with the highest ``order`` for each key, dropping the ``order`` column.

    ``key_filter`` holds a subset of the key columns. If given, only keys matching one of its rows are processed.
    """
    filtered = (
        versions
        if key_filter is None
        else versions.join(key_filter, key_filter.columns, "left_semi")
    )
    latest = filtered.groupBy(*keys).agg(
        max_by(struct(*versions.drop(*keys).columns), order).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*versions.drop(order).columns)
