"""Cogroup two DataFrames in bounded-size tiles for vectorized NumPy processing."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from datalathe.operators.joins import LookupTable
from datalathe.runtime import get_parallelism, get_shuffle_partitions, create_local_df

GROUPS_PER_PARTITION = 16

TileComparator = Callable[[pa.Table, pa.Table], Iterable[pa.RecordBatch]]


def group_by_task(df: DataFrame, n_tasks: int) -> GroupedData:
    """Group by the integer column ``task`` and distribute the groups evenly across partitions.

    Groups that are small in bytes but expensive to compute would otherwise be coalesced into one partition.
    """
    cores = get_parallelism(df)
    n_partitions = max(
        1, min(n_tasks, cores * math.ceil(n_tasks / (cores * GROUPS_PER_PARTITION)))
    )
    return (
        df.withColumn("task", col("task").cast("int"))
        .repartitionById(n_partitions, "task")
        .groupBy("task")
    )


class JoinSide(NamedTuple):
    """One side of a tiled join: its DataFrame, target maximum rows per tile and hash bucketing column."""

    rows: DataFrame
    tile_rows: int
    cut_by: str


def _replicate_to_tiles(
    counted: DataFrame,
    side: JoinSide,
    bucket_col: str,
    other_bucket_col: str,
    extra_cols: Sequence[Column] = (),
) -> DataFrame:
    """Hash each row into a bucket and replicate it for every bucket on the other side of its group."""
    bucketed_df = counted.withColumn(
        bucket_col, pmod(xxhash64(side.cut_by), f"{bucket_col}s").cast("int")
    )
    replicated_df = bucketed_df.withColumn(
        other_bucket_col, explode(sequence(lit(0), col(f"{other_bucket_col}s") - 1))
    )
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    return replicated_df.select(
        *(col(name).alias(name) for name in side.rows.columns),
        "_left",
        "_right",
        *extra_cols,
    )


def _compare_tiles(
    left_grouped: GroupedData,
    right_grouped: GroupedData,
    compare: TileComparator,
    schema: str,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compare_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        batches = list(compare(left, right)) if left.num_rows and right.num_rows else []
        return (
            pa.Table.from_batches(batches).cast(arrow_schema)
            if batches
            else arrow_schema.empty_table()
        )

    return left_grouped.cogroup(right_grouped).applyInArrow(compare_tile, schema)


def meet_in_tiles(
    left: JoinSide,
    right: JoinSide,
    group: str,
    sizes: Mapping[int, tuple[int, int]],
    compare: TileComparator,
    schema: str,
) -> DataFrame:
    """Call ``compare`` on every pair of ``left`` and ``right`` buckets that share the integer ``group`` key.

    A skewed group is split into more tiles, so no task holds more than about ``tile_rows`` rows of either side.
    Intended for a small number of groups whose left and right row counts are given in ``sizes``.
    """
    layout_rows, n_tasks = [], 0
    for key, (n_left, n_right) in sorted(sizes.items()):
        n_left_buckets = math.ceil(n_left / left.tile_rows)
        n_right_buckets = math.ceil(n_right / right.tile_rows)
        if n_left_buckets and n_right_buckets:
            layout_rows.append((key, n_left_buckets, n_right_buckets, n_tasks))
            n_tasks += n_left_buckets * n_right_buckets
    task_id = (col("_first") + col("_right") * col("_lefts") + col("_left")).alias(
        "task"
    )

    def group_by_tile(
        side: JoinSide, bucket_col: str, other_bucket_col: str
    ) -> GroupedData:
        layout_df = create_local_df(
            side.rows.sparkSession,
            layout_rows,
            f"{group} int, _lefts int, _rights int, _first int",
        )
        return group_by_task(
            _replicate_to_tiles(
                side.rows.join(broadcast(layout_df), group),
                side,
                bucket_col,
                other_bucket_col,
                [task_id],
            ),
            n_tasks,
        )

    return _compare_tiles(
        group_by_tile(left, "_left", "_right"),
        group_by_tile(right, "_right", "_left"),
        compare,
        schema,
    )


def cogroup_in_slices(
    left: JoinSide, right: DataFrame, group: str, compare: TileComparator, schema: str
) -> DataFrame:
    """Like ``meet_in_tiles``, but for any number of groups, each of which must be small in ``right``.

    Nothing is collected to the driver. ``left`` is scanned more than once, so it should be persisted or checkpointed.
    """
    bucket_counts_df = left.rows.groupBy(group).agg(
        ceil(count("*") / left.tile_rows).cast("int").alias("_lefts")
    )
    layout_lookup = LookupTable(bucket_counts_df.withColumn("_rights", lit(1)), [group])

    def group_by_tile(
        side: JoinSide, bucket_col: str, other_bucket_col: str
    ) -> GroupedData:
        tiled_df = _replicate_to_tiles(
            layout_lookup.attach(side.rows, "inner", rescan=True),
            side,
            bucket_col,
            other_bucket_col,
        )
        return tiled_df.repartition(
            get_shuffle_partitions(tiled_df), group, "_left"
        ).groupBy(group, "_left")

    right_side = left._replace(rows=right, cut_by=group)
    return _compare_tiles(
        group_by_tile(left, "_left", "_right"),
        group_by_tile(right_side, "_right", "_left"),
        compare,
        schema,
    )
