"""Sorting, ranking and running aggregates that avoid moving a whole table or group into one partition.

A window function processes each group in a single task. These operators instead range-partition the rows,
compute within each partition, and carry one summary row across each partition boundary.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from datalathe.functions.columns import ColumnLike, as_column, constant_array
from datalathe.operators.joins import join_null_safe
from datalathe.runtime import checkpoint, get_num_partitions

Aggregates = Mapping[str, tuple[str, ColumnLike]]

_AGGREGATE_FUNCTIONS = {"sum": F.sum, "min": F.min, "max": F.max}
_MERGE_FUNCTIONS = {
    "sum": lambda a, b: coalesce(a + b, a, b),
    "min": least,
    "max": greatest,
}


def sort_order(
    by: Sequence[str], ascending: bool | Sequence[bool] = True
) -> list[Column]:
    """Build sort expressions that put nulls last in both ascending and descending order."""
    directions = [ascending] * len(by) if isinstance(ascending, bool) else ascending
    return [
        (
            as_column(name).asc_nulls_last()
            if is_ascending
            else as_column(name).desc_nulls_last()
        )
        for name, is_ascending in zip(by, directions, strict=True)
    ]


def sort_rows(
    df: DataFrame, by: Sequence[str], ascending: bool | Sequence[bool] = True
) -> DataFrame:
    """Sort by the given columns, with nulls last."""
    return df.orderBy(*sort_order(by, ascending))


def top_k(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    k: int,
    keys: Sequence[str] = (),
    name: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows per group with their 1-based rank. Each task shuffles at most ``k`` rows per group."""
    candidates = df if keys else df.orderBy(*order_by).limit(k)
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return candidates.withColumn(name, rank).filter(col(name) <= k)


def best_row_per_group(
    df: DataFrame,
    by: Sequence[str],
    ascending: bool | Sequence[bool] = True,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the top row per group by a score (``by[0]``) and tie-breakers, ignoring rows with a missing score."""
    scored = df.dropna(subset=[by[0]])
    return top_k(scored, sort_order(by, ascending), 1, keys, "_place").drop("_place")


def add_running_aggregates(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    keys: Sequence[str] = (),
    *,
    before: Aggregates,
    overall: Aggregates | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows in each row's group (``before``) and over the whole group (``overall``).

    Each is specified as ``name: (function, column)``, where the function is ``sum``, ``min`` or ``max``.
    An aggregate over no rows is null. ``order_by`` must be unique within a group.
    """
    aggregates = {**before, **(overall or {})}
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )

    def aggregate_over(window: WindowSpec, name: str, value: ColumnLike) -> Column:
        frame = window.rowsBetween(
            Window.unboundedPreceding,
            -1 if name in before else Window.unboundedFollowing,
        )
        return _AGGREGATE_FUNCTIONS[aggregates[name][0]](value).over(frame)

    local_window = Window.partitionBy("_range", *keys).orderBy(*order_by)
    local = partitioned.withColumns(
        {
            name: aggregate_over(local_window, name, value)
            for name, (_, value) in aggregates.items()
        }
    )
    if get_num_partitions(partitioned) <= 1:
        return local.drop("_range")

    group_window = Window.partitionBy(*keys).orderBy("_range")
    n_partitions = F.count("*").over(
        group_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # Only a partition's first and last groups can cross a boundary, so this has at most two rows per partition.
    carry_over = (
        partitioned.groupBy(*keys, "_range")
        .agg(
            *(
                _AGGREGATE_FUNCTIONS[function](value).alias(name)
                for name, (function, value) in aggregates.items()
            )
        )
        .withColumns(
            {
                "_ranges": n_partitions,
                **{
                    f"_carried_{name}": aggregate_over(group_window, name, name)
                    for name in aggregates
                },
            }
        )
        .filter(col("_ranges") > 1)
        .drop("_ranges", *aggregates)
    )
    combined = {
        name: (_MERGE_FUNCTIONS[function] if name in before else coalesce)(
            col(f"_carried_{name}"), col(name)
        )
        for name, (function, _) in aggregates.items()
    }
    joined = join_null_safe(local, broadcast(carry_over), [*keys, "_range"], "left")
    return joined.withColumns(combined).drop(
        "_range", *(f"_carried_{name}" for name in aggregates)
    )


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnLike], name: str = "row_index"
) -> tuple[DataFrame, int]:
    """Add a global 0-based row index by a unique sort order, using one shuffle. Also return the row count."""
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = checkpoint(
        ordered.withColumns(
            {"_range": spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min(name), F.count("*")).collect()
    )
    starts = [0, *accumulate(size for _, _, size in partition_stats)]
    offsets = {
        partition_id: start - min_id
        for (partition_id, min_id, _), start in zip(
            partition_stats, starts, strict=False
        )
    }
    offset_array = constant_array(
        (
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ),
        "bigint",
    )
    return (
        partitioned.withColumn(name, col(name) + get(offset_array, "_range")).drop(
            "_range"
        ),
        starts[-1],
    )


def row_index(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    keys: Sequence[str] = (),
    name: str = "row_index",
    size: str | None = None,
) -> DataFrame:
    """Add a consecutive 0-based row index per group and, optionally, the group's row count in the column ``size``."""
    if not keys:
        indexed, count = number_rows(df, order_by, name)
        return indexed.withColumn(size, lit(count).cast("long")) if size else indexed
    count_agg = ("sum", lit(1))
    with_counts = add_running_aggregates(
        df,
        order_by,
        keys,
        before={name: count_agg},
        overall={size: count_agg} if size else None,
    )
    return with_counts.withColumn(name, coalesce(name, lit(0)))


def add_rank(
    df: DataFrame, order_by: Sequence[ColumnLike], name: str = "place"
) -> DataFrame:
    """Add a global 1-based rank without moving all rows into one partition."""
    return row_index(df, order_by, name=name).withColumn(
        name, (col(name) + 1).cast("int")
    )


def slice_rows(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    start: int = 0,
    stop: int | None = None,
    name: str = "row_index",
) -> DataFrame:
    """Add a row index and return the rows whose index is in ``[start, stop)``."""
    page = row_index(df, order_by, name=name).filter(col(name) >= start)
    return page if stop is None else page.filter(col(name) < stop)
