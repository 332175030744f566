"""Select, cast and impute the columns of a raw table."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    desc,
    format_string,
    last_day,
    lit,
    regexp_extract,
    to_date,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from datalathe.functions.calendar import parse_date
from datalathe.functions.columns import as_column
from datalathe.functions.numeric import (
    finite_or_null,
    parse_number,
    round_half_even,
    safe_divide,
)
from datalathe.operators.ordering import row_index
from datalathe.operators.quantiles import quantile_edges
from datalathe.runtime import checkpoint, map_concurrently

# Each role is assigned to the first column whose name contains one of its keywords.
ROLE_KEYWORDS = {
    "date": ("date", "quarter", "month", "year"),
    "target": ("deliver", "sales", "sold", "units", "volume"),
    "price": ("price", "revenue", "asp", "amount"),
}
# Minimum fraction of all rows that must parse as numbers for a string column to be treated as numeric.
NUMERIC_THRESHOLD = 0.7
# Date assigned to the first row of an export that has no date column.
FIRST_QUARTER_END = dt.date(2015, 3, 31)


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns with a numeric type."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def missing_to_null(df: DataFrame, name: str) -> Column:
    """Return the column with NaN and infinite values replaced by null."""
    return (
        finite_or_null(name)
        if isinstance(df.schema[name].dataType, DoubleType | FloatType)
        else as_column(name)
    )


def select_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    kind: Literal["numeric", "other"] | None = None,
) -> DataFrame:
    """Select columns by name, by exclusion, or by whether they are numeric."""
    numeric = set(numeric_columns(df))
    names = [
        name for name in (df.columns if keep is None else keep) if name not in drop
    ]
    return df.select(
        *(
            as_column(name)
            for name in names
            if kind is None or (name in numeric) == (kind == "numeric")
        )
    )


def filter_rows(
    df: DataFrame, *conditions: Column, require: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that satisfy all conditions and have no missing values in the ``require`` columns.

    List any float columns used in comparisons in ``require``, because Spark treats NaN as larger than any number.
    """
    return drop_missing(df, require).filter(reduce(and_, conditions, lit(True)))


def filter_by_keys(df: DataFrame, key: str, values: Sequence) -> DataFrame:
    """Return the rows whose ``key`` is in ``values``."""
    return df.filter(as_column(key).isin(*values))


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any ``subset`` column (all columns by default)."""
    names = df.columns if subset is None else subset
    return df.filter(
        reduce(
            and_, (missing_to_null(df, name).isNotNull() for name in names), lit(True)
        )
    )


def drop_duplicate_rows(df: DataFrame, position_col: str | None = None) -> DataFrame:
    """Deduplicate rows. If given, ``position_col`` is excluded from the comparison and its minimum is kept."""
    if position_col is None:
        return df.distinct()
    key_cols = [as_column(name) for name in df.columns if name != position_col]
    return (
        df.groupBy(*key_cols)
        .agg(F.min(position_col).alias(position_col))
        .select(*map(as_column, df.columns))
    )


def add_ratio(df: DataFrame, name: str, dividend: str, divisor: str) -> DataFrame:
    """Add a ratio column, null for a zero divisor. Reject non-numeric columns, which Spark could cast silently."""
    non_numeric = sorted({dividend, divisor} - set(numeric_columns(df)))
    if non_numeric:
        raise TypeError(
            f"Only numeric columns can be divided, not {', '.join(non_numeric)}."
        )
    return df.withColumn(name, safe_divide(dividend, divisor))


def normalize_names(df: DataFrame) -> DataFrame:
    """Normalise column names to lower-case words joined by underscores."""
    names = ["_".join(re.findall("[a-z0-9]+", header.lower())) for header in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(
            f"Several headers normalise to the same name: {', '.join(map(repr, duplicates))}"
        )
    return df.toDF(*names)


def detect_roles(names: Sequence[str]) -> dict[str, str | None]:
    """Infer the date, target and price columns from normalised names. Only the target is required."""
    roles = {
        role: next(filter(re.compile("|".join(words)).search, names), None)
        for role, words in ROLE_KEYWORDS.items()
    }
    if roles["target"] is None:
        raise ValueError(
            f"No target column: a header must contain one of {', '.join(ROLE_KEYWORDS['target'])}."
        )
    return roles


def count_numeric_values(
    df: DataFrame, names: Sequence[str]
) -> tuple[int, dict[str, int]]:
    """Return the row count and, per column, the count of values that parse as numbers, in a single scan."""
    n_rows, *counts = df.agg(
        F.count("*"), *(F.count(parse_number(name)) for name in names)
    ).first()
    return n_rows, dict(zip(names, counts, strict=True))


def coerce_numeric(
    df: DataFrame, threshold: float = NUMERIC_THRESHOLD, exclude: Sequence[str] = ()
) -> DataFrame:
    """Cast a string column to double if at least ``threshold`` of all rows parse; unparseable values become null."""
    string_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType) and field.name not in exclude
    ]
    if not string_cols:
        return df
    n_rows, counts = count_numeric_values(df, string_cols)
    return df.withColumns(
        {
            name: parse_number(name)
            for name in string_cols
            if n_rows and counts[name] / n_rows >= threshold
        }
    )


def coerce_dates(
    df: DataFrame, name: str, position_col: str, *formats: str
) -> DataFrame:
    """Cast column ``name`` to a date. Values that match none of the ``formats`` (see ``parse_date``) become null.

    If the column is absent, it is filled with consecutive quarter ends in ``position_col`` order. A date given
    as ``year`` with an optional ``month`` or ``quarter`` becomes the first day of that period.
    """
    if name not in df.columns:
        months = (col("_quarter") * 3).cast("int")
        quarter_end = last_day(add_months(lit(FIRST_QUARTER_END), months))
        return (
            row_index(df, [position_col], name="_quarter")
            .withColumn(name, quarter_end)
            .drop("_quarter")
        )
    parts = {
        part: parse_number(part).try_cast("int")
        for part in ("year", "quarter", "month")
        if part in df.columns
    }
    if name in parts and "year" in parts and not formats:
        quarter = (
            regexp_extract("quarter", "[1-4]", 0).try_cast("int")
            if "quarter" in parts
            else lit(1)
        )
        date_string = format_string(
            "%04d-%02d-01", parts["year"], parts.get("month", quarter * 3 - 2)
        )
        return df.withColumn(name, parse_date(date_string)).drop(
            *(part for part in parts if part != name)
        )
    if isinstance(df.schema[name].dataType, StringType | NumericType):
        return df.withColumn(name, parse_date(name, *formats))
    return df.withColumn(name, to_date(name))


@dataclass(frozen=True)
class SalesTable:
    """A cleaned sales export and the roles of its columns."""

    rows: DataFrame
    position: str
    date: str
    target: str
    price: str | None

    def checkpointed(self) -> SalesTable:
        """Return a checkpointed copy, so that reusing the table does not repeat the cleaning."""
        return replace(self, rows=checkpoint(self.rows))


def clean_sales_table(
    raw: DataFrame,
    position_col: str = "line_no",
    numeric_cols: Sequence[str] = (),
    string_cols: Sequence[str] = (),
    date_formats: Sequence[str] = (),
    require_target: bool = True,
) -> SalesTable:
    """Cast and deduplicate a raw text export, dropping rows with a null date or, if required, a null target.

    Columns in ``numeric_cols`` or ``string_cols`` get the declared type; other types are inferred from the data.
    Dates are parsed as yyyy-MM-dd unless ``date_formats`` is given.
    """
    normalized = normalize_names(raw)
    names = [name for name in normalized.columns if name != position_col]
    roles = detect_roles(names)
    date = roles["date"] or "date"
    target = roles["target"]
    casts = {
        name: parse_number(name) for name in names if name in (*numeric_cols, target)
    }
    casts[position_col] = col(position_col).cast("long")
    typed = coerce_numeric(normalized.withColumns(casts), exclude=[date, *string_cols])
    typed = coerce_dates(typed, date, position_col, *date_formats)
    if date in ROLE_KEYWORDS["date"]:
        typed = typed.withColumnRenamed(date, "date")
        date = "date"
    # Including the aggregated position column prevents predicate pushdown, which would evaluate the casts twice.
    rows = drop_duplicate_rows(typed, position_col).dropna(
        subset=[position_col, date, *[target] * require_target]
    )
    return SalesTable(rows, position_col, date, target, roles["price"])


def fit_imputer(
    df: DataFrame,
    strategies: Mapping[str, Literal["median", "mean", "rounded_mean", "mode"]],
) -> dict[str, Any]:
    """Compute each column's fill value, or ``None`` if all values are missing. Mode ties go to the smallest value."""

    def fit_column(name: str) -> Any:
        strategy = strategies[name]
        values = df.select(missing_to_null(df, name).alias("value")).dropna()
        if strategy == "median":
            edges = quantile_edges(values, "value", 2)
            return edges[1] if edges else None
        if strategy == "mode":
            mode_row = (
                values.groupBy("value").count().orderBy(desc("count"), "value").first()
            )
            return mode_row.value if mode_row else None
        means = {"mean": avg("value"), "rounded_mean": round_half_even(avg("value"))}
        return values.agg(means[strategy]).first()[0]

    fill_values = map_concurrently(df.sparkSession, fit_column, strategies)
    return dict(zip(strategies, fill_values, strict=True))


def impute(df: DataFrame, fill_values: Mapping[str, Any]) -> DataFrame:
    """Replace the missing values in each column with a fitted or constant value."""
    return df.withColumns(
        {
            name: coalesce(missing_to_null(df, name), lit(fill))
            for name, fill in fill_values.items()
        }
    )
