"""Fixed-radius neighbour search using an equi-join on grid cells.

The grid indexes only a few dimensions, which limits the number of adjacent cells without missing any pair. Points
are sorted by cell and chunked into blocks, and each block is recursively split into pieces of bounded size, so dense
cells are split and sparse cells share a piece. A query is joined to the blocks of nearby cells and then to their
pieces, pruning by bounding box at both levels. Bounding boxes are plain DataFrames and are never fitted or collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    floor,
    greatest,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    when,
)
from pyspark.sql.types import StructType

from datalathe.operators.batches import coalesce_batches, to_matrix
from datalathe.operators.joins import join_one_to_many
from datalathe.operators.tiling import TileComparator, JoinSide, cogroup_in_slices
from datalathe.runtime import checkpoint

MAX_GRID_AXES = 3
BLOCK_ROWS = 65_536
PIECE_ROWS = 1024
TILE_ROWS = 8192
# Within a cell, sort points by progressively finer cells over all dimensions to keep blocks spatially compact.
_REFINEMENT_FACTORS = (1, 2, 4, 8)
_ROUNDING_FACTOR = 1 + 1e-9


def _split_at_median(vectors: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Recursively split row indices at the median of the highest-variance axis into parts of at most ``PIECE_ROWS``."""
    if len(rows) <= PIECE_ROWS:
        yield rows
        return
    split_axis = vectors[rows].std(axis=0).argmax()
    for half in np.array_split(
        rows[np.argsort(vectors[rows, split_axis], kind="stable")], 2
    ):
        yield from _split_at_median(vectors, half)


def _split_into_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    id_counter = count(TaskContext.get().partitionId() << 32)
    for rows, block_id in zip(
        coalesce_batches(batches, BLOCK_ROWS), id_counter, strict=False
    ):
        for indices in _split_at_median(
            to_matrix(rows["vector"]), np.arange(rows.num_rows)
        ):
            piece_rows = rows.take(indices).append_column(
                "block", [np.full(len(indices), block_id)]
            )
            yield from piece_rows.append_column(
                "piece", [np.full(len(indices), next(id_counter))]
            ).to_batches()


@dataclass(frozen=True)
class Grid:
    """A uniform grid with cell size ``width`` over a subset of the dimensions of the ``vector`` column."""

    width: float
    axes: tuple[int, ...]
    dimensions: int

    @classmethod
    def over(cls, points: DataFrame, width: float) -> Grid | None:
        """Build a grid on the axes with the largest interquartile range, or return ``None`` if there are no points."""
        quartiles = percentile_approx("value", [0.25, 0.75], 100)
        by_axis = points.select(posexplode("vector").alias("axis", "value")).groupBy(
            "axis"
        )
        iqr_by_axis = dict(by_axis.agg(quartiles[1] - quartiles[0]).collect())
        grid_axes = sorted(iqr_by_axis, key=lambda axis: (-iqr_by_axis[axis], axis))[
            :MAX_GRID_AXES
        ]
        return (
            cls(width or 1.0, tuple(grid_axes), len(iqr_by_axis))
            if iqr_by_axis
            else None
        )

    def _step(self, axis: int, shift: Column | float = 0.0) -> Column:
        return floor((col("vector")[axis] + shift) / self.width)

    def place(self, points: DataFrame, id_column: str) -> DataFrame:
        """Partition points spatially, adding their ``block`` and ``piece`` IDs."""
        subcells = (
            expr(f"transform(vector, x -> floor(x * {factor / self.width}D))")
            for factor in _REFINEMENT_FACTORS
        )
        keyed_df = points.withColumn(
            "_order", concat(array(*map(self._step, self.axes)), *subcells)
        )
        sorted_df = (
            keyed_df.repartitionByRange("_order", id_column)
            .sortWithinPartitions("_order", id_column)
            .drop("_order")
        )
        schema = StructType(
            [*points.schema, *StructType.fromDDL("block bigint, piece bigint")]
        ).toNullable()
        return checkpoint(sorted_df.mapInArrow(_split_into_tiles, schema))

    def visit(
        self,
        queries: DataFrame,
        points: DataFrame,
        group_column: str,
        comparator: TileComparator,
        schema: str,
    ) -> DataFrame:
        """Apply ``comparator`` to each query and the pieces of ``points`` within its search radius, ``reach``.

        ``points`` must come from ``place``, and ``reach`` must not exceed the grid width. The first column of
        ``queries`` is the query ID. A query skips any piece in which every row's ``group_column`` equals
        the query's ``own`` column.
        """
        join_keys = [f"_step_{axis}" for axis in self.axes]
        radius = col("reach") * _ROUNDING_FACTOR
        candidates = queries
        keyed_points = points.withColumns(
            dict(zip(join_keys, map(self._step, self.axes), strict=True))
        )
        for key, axis in zip(join_keys, self.axes, strict=True):
            candidates = candidates.withColumn(
                key,
                explode(sequence(self._step(axis, -radius), self._step(axis, radius))),
            )

        coords = [col("vector")[axis] for axis in range(self.dimensions)]
        bounds = array(*map(F.min, coords)).alias("_low"), array(
            *map(F.max, coords)
        ).alias("_high")
        single_group = when(
            F.min(group_column) == F.max(group_column), F.min(group_column)
        ).alias("_sole")
        axis_distances = (
            greatest(col("_low")[i] - x, x - col("_high")[i], lit(0.0))
            for i, x in enumerate(coords)
        )
        is_candidate = (sum(d * d for d in axis_distances) <= radius * radius) & ~col(
            "_sole"
        ).eqNullSafe(col("own"))
        for level in ("block", "piece"):
            bounding_boxes = keyed_points.groupBy(*join_keys, level).agg(
                *bounds, single_group
            )
            candidates = (
                join_one_to_many(candidates, bounding_boxes, join_keys, rescan=True)
                .filter(is_candidate)
                .drop("_low", "_high", "_sole")
            )
            join_keys = [*join_keys, level]
        id_column = queries.columns[0]
        query_pieces = candidates.select(*queries.columns, "piece").dropDuplicates(
            [id_column, "piece"]
        )
        return cogroup_in_slices(
            JoinSide(checkpoint(query_pieces), TILE_ROWS, id_column),
            points,
            "piece",
            comparator,
            schema,
        )
