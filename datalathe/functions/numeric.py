"""Scalar numeric expressions that represent missing values only as null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    get,
    lit,
    log,
    regexp_extract_all,
    replace,
    rint,
    shiftrightunsigned,
    sqrt,
    trim,
    try_divide,
    when,
    xxhash64,
)

from datalathe.functions.columns import ColumnLike, as_column

# An ASCII decimal with optional sign, point and exponent. A plain cast would also accept 'NaN' and '12d'.
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_RANDOM_BITS = 52


def finite_or_null(column: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(column)
    return when((value > -math.inf) & (value < math.inf), value)


def parse_number(column: ColumnLike) -> Column:
    """Parse text such as ``' $1,234.50'`` as a double; anything that is not a finite decimal becomes null."""
    cleaned = trim(
        replace(replace(as_column(column).cast("string"), lit(",")), lit("$"))
    )
    return finite_or_null(
        get(regexp_extract_all(cleaned, lit(_DECIMAL_PATTERN), 0), 0).cast("double")
    )


def safe_divide(dividend: ColumnLike, divisor: ColumnLike) -> Column:
    """Divide two columns, returning null where the divisor is zero."""
    return try_divide(as_column(dividend), as_column(divisor))


def bucket_by_sign(column: ColumnLike, small_threshold: float = 10) -> Column:
    """Label a number by its sign and magnitude, preserving nulls."""
    value = as_column(column)
    return (
        when(value < 0, "negative")
        .when(value == 0, "zero")
        .when(value <= small_threshold, "small positive")
        .when(value > small_threshold, "large positive")
    )


def clip(column: ColumnLike, low: float = -math.inf, high: float = math.inf) -> Column:
    """Clip a value to ``[low, high]``. Unlike ``greatest`` and ``least``, this preserves nulls."""
    value = as_column(column)
    return when(value < low, low).when(value > high, high).otherwise(value)


def round_half_even(column: ColumnLike, digits: int = 0) -> Column:
    """Round the binary floating-point value half to even, as NumPy does: 1.015 gives 1.01 at two digits."""
    factor = 10.0**digits
    return rint(as_column(column) * factor) / factor


def seeded_hash(seed: int, *key_columns: ColumnLike) -> Column:
    """Hash the seed and key columns to 64 pseudorandom bits that are stable across partitioning and task retries."""
    return xxhash64(lit(seed), *key_columns)


def seeded_uniform(seed: int, *key_columns: ColumnLike) -> Column:
    """Draw a deterministic uniform sample from the open interval (0, 1)."""
    return (
        shiftrightunsigned(seeded_hash(seed, *key_columns), 64 - _RANDOM_BITS) + 0.5
    ) / float(2**_RANDOM_BITS)


def seeded_normal(seed: int, *key_columns: ColumnLike) -> Column:
    """Draw a deterministic standard normal sample using the Box-Muller transform."""
    radius = sqrt(-2.0 * log(seeded_uniform(seed, *key_columns, lit(1))))
    return radius * cos(2 * math.pi * seeded_uniform(seed, *key_columns, lit(2)))
