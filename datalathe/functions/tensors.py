"""Operations on vectors and matrices stored in array columns, in row-major order with zero-based indices."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_position,
    flatten,
    get,
    lit,
    sequence,
    size,
    sqrt,
    transform,
    when,
    zip_with,
)

from datalathe.functions.columns import ColumnLike, as_column


def _split_evenly(values: Column, num_chunks: int, chunk_size: int) -> Column:
    return transform(
        sequence(lit(0), lit(num_chunks - 1)),
        lambda i: F.slice(values, i * chunk_size + 1, chunk_size),
    )


def reshape(column: ColumnLike, shape: Sequence[int]) -> Column:
    """Reshape a flat array into nested arrays of ``shape``; return null if its length does not match."""
    nested = as_column(column)
    for axis in range(len(shape) - 1, 0, -1):
        nested = _split_evenly(nested, math.prod(shape[:axis]), shape[axis])
    return when(size(column) == math.prod(shape), nested)


def flatten_tensor(column: ColumnLike, dimensions: int = 2) -> Column:
    """Flatten a nested array to one dimension; the inverse of ``reshape``."""
    flat = as_column(column)
    for _ in range(dimensions - 1):
        flat = flatten(flat)
    return flat


def _index_or_slice(values: Column, index: int | range | None) -> Column:
    if index is None:
        return values
    if isinstance(index, int):
        return get(values, index)
    if index.step != 1:
        raise ValueError("Only ranges with step 1 can be sliced.")
    return F.slice(values, index.start + 1, len(index))


def tensor_slice(
    matrix: ColumnLike,
    rows: int | range | None = None,
    columns: int | range | None = None,
) -> Column:
    """Select a row, column or submatrix. An integer drops its axis, a range keeps it, and ``None`` selects all."""
    selected_rows = _index_or_slice(as_column(matrix), rows)
    if isinstance(rows, int) or columns is None:
        return _index_or_slice(selected_rows, columns)
    return transform(selected_rows, lambda row: _index_or_slice(row, columns))


def tensor_where(
    column: ColumnLike, predicate: Callable[[Column], Column], dimensions: int = 1
) -> Column:
    """Return the elements that satisfy ``predicate`` as a flat array."""
    return F.filter(flatten_tensor(column, dimensions), predicate)


def elementwise(
    left: ColumnLike, right: ColumnLike, operation: Callable[[Column, Column], Column]
) -> Column:
    """Apply a binary operation to two vectors element-wise, in double precision."""
    return zip_with(
        left, right, lambda a, b: operation(a.cast("double"), b.cast("double"))
    )


def scale(column: ColumnLike, factor: float | Column) -> Column:
    """Multiply a vector by a scalar."""
    return transform(column, lambda value: value * factor)


def vector_sum(column: ColumnLike) -> Column:
    """Sum the elements of a vector."""
    return aggregate(column, lit(0.0), lambda acc, value: acc + value)


def dot(left: ColumnLike, right: ColumnLike) -> Column:
    """Compute the dot product of two vectors."""
    return vector_sum(elementwise(left, right, lambda a, b: a * b))


def l2_norm(column: ColumnLike) -> Column:
    """Compute the Euclidean norm of a vector, or the Frobenius norm of a flattened matrix."""
    return sqrt(
        aggregate(
            column, lit(0.0), lambda acc, value: acc + value.cast("double") * value
        )
    )


def squared_distance(left: ColumnLike, right: ColumnLike) -> Column:
    """Compute the squared Euclidean distance between two vectors."""
    return vector_sum(elementwise(left, right, lambda a, b: (a - b) * (a - b)))


def arg_max(column: ColumnLike) -> Column:
    """Return the index of the largest element, breaking ties by the lowest index."""
    return (array_position(column, array_max(column)) - 1).cast("int")


def all_between(column: ColumnLike, low: float, high: float) -> Column:
    """Check that an array is non-empty, has no nulls and has all its elements strictly between the two bounds."""
    # For an absent value, ``array_contains`` returns null exactly when the array has a null. This avoids an
    # interpreted loop over the elements.
    in_bounds = (
        (array_min(column) > low)
        & (array_max(column) < high)
        & ~array_contains(column, low)
    )
    return in_bounds.eqNullSafe(True)


def is_finite_vector(column: ColumnLike, length: int) -> Column:
    """Check that an array has exactly ``length`` elements, none of them null, NaN or infinite."""
    return (size(column) == length) & all_between(column, -math.inf, math.inf)
