"""Partition vectors into k-means cells (an IVF index), and route queries only to the relevant cells.

A table of n rows gets about sqrt(n) cells, which balances the cost of searching the centres and searching a cell.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, get, lit, posexplode

from datalathe.functions.columns import constant_array
from datalathe.functions.numeric import seeded_uniform
from datalathe.operators.batches import (
    MAX_MATRIX_ENTRIES,
    from_matrix,
    map_batches,
    nearest_centres,
    squared_distances,
    sum_over_batches,
    to_matrix,
)
from datalathe.operators.tiling import TileComparator, JoinSide, meet_in_tiles
from datalathe.runtime import checkpoint, get_parallelism

TILE_ROWS = 8192
# Maximum tiles of corpus rows and maximum cells per block. Each cell takes one bit of the block's long bitmask.
BLOCK_TILES, _BLOCK_CELLS = 4, 63
SAMPLES_PER_CELL = 16
_CENTRE_ITERATIONS = 8
_ROUNDING_TOLERANCE = 1e-6


def _cell_sums(batch: pa.RecordBatch, centres: np.ndarray) -> list[np.ndarray]:
    vectors = to_matrix(batch["vector"])
    sums = np.zeros_like(centres)
    cell_ids = nearest_centres(vectors, centres)
    np.add.at(sums, cell_ids, vectors)
    return [sums, np.bincount(cell_ids, minlength=len(centres))]


def _fit_centres(vectors: DataFrame, n: int, cells: int) -> np.ndarray:
    """Fit centres with Lloyd's algorithm, sampling about ``SAMPLES_PER_CELL`` of the ``n`` rows per cell.

    Only the centres are collected to the driver.
    """
    sample_key = seeded_uniform(0, *vectors.columns)
    sample = checkpoint(
        vectors.filter(sample_key * n <= SAMPLES_PER_CELL * cells).hint("rebalance")
    )
    centres = to_matrix(sample.orderBy(sample_key).limit(cells).toArrow()["vector"])
    for _ in range(_CENTRE_ITERATIONS):
        sums, sizes = sum_over_batches(
            sample.select("vector"), partial(_cell_sums, centres=centres)
        )
        centres = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass(frozen=True)
class CellIndex:
    """The centre, radius and row count of each cell. Rows are assigned to the cell with the nearest centre."""

    centres: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray

    def cells_needed(
        self, queries: np.ndarray, targets: np.ndarray, recall: float
    ) -> int:
        """Return how many nearest cells to probe for a ``recall`` fraction of queries to find their target row."""
        sq_dists = squared_distances(queries, self.centres)
        target_sq_dists = sq_dists[
            np.arange(len(queries)), nearest_centres(targets, self.centres)
        ]
        return int(
            np.quantile(
                (sq_dists <= target_sq_dists[:, None]).sum(axis=1),
                recall,
                method="higher",
            )
        )

    def closest(self, vectors: np.ndarray, cells: int, rows: int) -> np.ndarray:
        """Return a mask of each vector's nearest ``cells`` cells, extended to cover at least ``rows`` rows."""
        order = squared_distances(vectors, self.centres).argsort(axis=1)
        selected = (np.arange(order.shape[1]) < cells) | (
            self.sizes[order].cumsum(axis=1) - self.sizes[order] < rows
        )
        mask = np.zeros_like(selected)
        np.put_along_axis(mask, order, selected, axis=1)
        return mask

    def within(self, vectors: np.ndarray, reach: np.ndarray | float) -> np.ndarray:
        """Return a mask of the cells that may contain a row within distance ``reach`` of each vector.

        Pruning uses two bounds: a cell's rows lie within its radius, and on its side of the hyperplane halfway
        between its centre and any other centre.
        """
        sq_dists = squared_distances(vectors, self.centres)
        centre_dists = np.sqrt(
            squared_distances(self.centres[sq_dists.argmin(axis=1)], self.centres)
        )
        plane_dists = (sq_dists - sq_dists.min(axis=1, keepdims=True)) / np.where(
            centre_dists > 0, 2 * centre_dists, np.inf
        )
        lower_bound = np.maximum(np.sqrt(sq_dists) - self.radii, plane_dists)
        return lower_bound <= np.reshape(
            reach, (-1, 1)
        ) + _ROUNDING_TOLERANCE * np.sqrt(sq_dists.max(axis=1, keepdims=True))


def assign_to_cells(
    rows: DataFrame, cell_index: CellIndex
) -> tuple[DataFrame, CellIndex]:
    """Assign new rows a ``cell`` by their ``vector``, and return them with the updated index. Centres are not refit."""
    centres = cell_index.centres

    def assign_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        vectors = to_matrix(batch["vector"])
        cell_ids = nearest_centres(vectors, centres)
        return [
            cell_ids.astype(np.int32),
            np.linalg.norm(vectors - centres[cell_ids], axis=1),
        ]

    assigned = checkpoint(
        map_batches(rows, assign_batch, "cell int, _offset double", keep=rows.columns)
    )
    radii = cell_index.radii.copy()
    sizes = cell_index.sizes.copy()
    for cell, radius, size in (
        assigned.groupBy("cell").agg(F.max("_offset"), count("*")).collect()
    ):
        radii[cell], sizes[cell] = max(radii[cell], radius), sizes[cell] + size
    return assigned.drop("_offset"), CellIndex(centres, radii, sizes)


def partition_into_cells(corpus: DataFrame) -> tuple[DataFrame, CellIndex | None]:
    """Build a cell index on ``vector`` and add a ``cell`` column. The index is ``None`` if the corpus is empty.

    ``corpus`` must have distinct rows and be stored or checkpointed.
    """
    n = corpus.count()
    if n == 0:
        return corpus.withColumn("cell", lit(0)), None
    centres = _fit_centres(corpus, n, math.ceil(math.sqrt(n)))
    return assign_to_cells(
        corpus,
        CellIndex(centres, np.zeros(len(centres)), np.zeros(len(centres), np.int64)),
    )


def _block_starts(sizes: np.ndarray, rows: int) -> np.ndarray:
    """Return the first cell of each block. A block has at most ``rows`` rows, unless it is a single cell."""
    starts, block_size = [], math.inf
    for cell, size in enumerate(sizes):
        if block_size + size > rows or cell - starts[-1] == _BLOCK_CELLS:
            starts.append(cell)
            block_size = 0
        block_size += size
    return np.array(starts)


def probe_cells(
    queries: DataFrame,
    corpus: DataFrame,
    cell_index: CellIndex,
    select_cells: Callable[[pa.RecordBatch], np.ndarray],
    compare: TileComparator,
    schema: str,
) -> DataFrame:
    """Route queries to the cells in the ``select_cells`` mask, and ``compare`` them with those cells' corpus rows.

    A query is shuffled once per block it probes, with a bitmask of the cells to probe in that block. The first column
    of each side is its row ID. Corpus rows in cells that no query probes are not read.
    """
    n_cells = len(cell_index.sizes)
    block_rows = BLOCK_TILES * TILE_ROWS
    starts = _block_starts(cell_index.sizes, block_rows)
    blocks = np.searchsorted(starts, np.arange(n_cells), side="right") - 1
    bits = 1 << (np.arange(n_cells) - starts[blocks])

    def route(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            from_matrix(np.add.reduceat(select_cells(batch) * bits, starts, axis=1))
        ]

    def compare_by_cell(
        query_tile: pa.Table, corpus_tile: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        bitmasks = query_tile["marks"].to_numpy()
        cell_ids = corpus_tile["cell"].to_numpy()
        for cell in np.unique(cell_ids):
            if (query_mask := bitmasks & bits[cell] != 0).any():
                yield from compare(
                    query_tile.filter(query_mask), corpus_tile.filter(cell_ids == cell)
                )

    routed = map_batches(
        queries,
        route,
        "route array<bigint>",
        queries.columns,
        math.ceil(MAX_MATRIX_ENTRIES / n_cells),
    )
    exploded = checkpoint(routed).select(
        *queries.columns, posexplode("route").alias("block", "marks")
    )
    probes = exploded.filter(col("marks") != 0)
    query_counts, bitmasks = np.zeros((2, len(starts)), np.int64)
    for block, *stats in (
        probes.groupBy("block").agg(count("*"), bit_or("marks")).collect()
    ):
        query_counts[block], bitmasks[block] = stats
    is_probed = bitmasks[blocks] & bits != 0
    sizes = dict(
        enumerate(
            zip(
                query_counts,
                np.add.reduceat(cell_index.sizes * is_probed, starts),
                strict=True,
            )
        )
    )
    candidates = corpus.filter(
        f"cell in ({', '.join(map(str, [-1, *np.flatnonzero(is_probed)]))})"
    )
    candidates = candidates.withColumn(
        "block", get(constant_array(blocks.tolist(), "int"), col("cell"))
    )
    queries_per_tile = min(
        block_rows, int(query_counts.sum()) // get_parallelism(queries) + 1
    )
    sides = JoinSide(probes, queries_per_tile, probes.columns[0]), JoinSide(
        candidates, block_rows, candidates.columns[0]
    )
    return meet_in_tiles(*sides, "block", sizes, compare_by_cell, schema)
