"""K-nearest-neighbour search between DataFrames of vectors, without a cross join.

Each query is routed only to the cells that may contain its neighbours. It is compared with one
bounded-size tile at a time, and each tile returns at most ``k`` hits per query.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, least, lit, sqrt, when

from datalathe.operators.batches import (
    BATCH_ROWS,
    MAX_MATRIX_ENTRIES,
    coalesce_batches,
    map_batches,
    to_matrix,
    iter_batch_distances,
)
from datalathe.operators.cells import (
    TILE_ROWS,
    CellIndex,
    partition_into_cells,
    probe_cells,
)
from datalathe.operators.grid import Grid
from datalathe.operators.joins import FINGERPRINT_COLUMNS, with_fingerprint
from datalathe.operators.ordering import top_k
from datalathe.operators.splits import bounded_sample
from datalathe.runtime import checkpoint, create_local_df

CALIBRATION_QUERIES = 512


def _top_k_in_tile(
    queries: pa.Table, members: pa.Table, k: int, in_reach: bool = False
) -> Iterator[pa.RecordBatch]:
    """Yield the ``k`` nearest members for each query.

    Candidates are selected by approximate distances from a matrix product, then re-ranked by exact distance.
    If ``in_reach`` is set, members outside the query's search radius (the ``reach`` column) are excluded.
    """
    members = members.sort_by("neighbor_id")
    vectors = to_matrix(members["vector"])
    ids = members["neighbor_id"].combine_chunks()
    kth = min(k, len(vectors)) - 1
    for batch, approx in iter_batch_distances(queries, vectors):
        query_vectors = to_matrix(batch["vector"])
        bound = (
            np.square(batch["reach"].to_numpy())
            if in_reach
            else np.full(len(batch), np.inf)
        )
        tolerance = 1e-12 * approx.max(axis=1)
        if not len(
            active_rows := np.flatnonzero(approx.min(axis=1) <= bound + tolerance)
        ):
            continue
        approx = approx if len(active_rows) == len(approx) else approx[active_rows]
        cutoff = (
            np.minimum(np.partition(approx, kth, axis=1)[:, kth], bound[active_rows])
            + tolerance[active_rows]
        )
        rows, columns = np.divmod(
            np.flatnonzero(approx <= cutoff[:, None]), len(vectors)
        )
        rows = active_rows[rows]
        chunks = (
            slice(start, start + BATCH_ROWS)
            for start in range(0, len(rows), BATCH_ROWS)
        )
        exact = np.concatenate(
            [
                np.square(query_vectors[rows[chunk]] - vectors[columns[chunk]]).sum(
                    axis=1
                )
                for chunk in chunks
            ]
        )
        rank_in_row = np.arange(len(rows)) - np.searchsorted(rows, rows)
        top_indices = np.lexsort((columns, exact, rows))[rank_in_row < k]
        hits = {
            "query_id": batch["query_id"].take(rows[top_indices]),
            "neighbor_id": ids.take(columns[top_indices]),
        }
        yield pa.record_batch({**hits, "distance": exact[top_indices]})


def _hit_schema(queries: DataFrame, members: DataFrame) -> str:
    query_id_type = queries.schema["query_id"].dataType
    neighbor_id_type = members.schema["neighbor_id"].dataType
    return f"query_id {query_id_type.simpleString()}, neighbor_id {neighbor_id_type.simpleString()}, distance double"


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    return top_k(hits, ["distance", "neighbor_id"], k, ["query_id"])


def _search_cells(
    queries: DataFrame,
    members: DataFrame,
    cell_index: CellIndex,
    k: int,
    select_cells: Callable,
    in_reach: bool = False,
) -> DataFrame:
    search_tile = partial(_top_k_in_tile, k=k, in_reach=in_reach)
    return probe_cells(
        queries,
        members,
        cell_index,
        select_cells,
        search_tile,
        _hit_schema(queries, members),
    )


def search_exact(
    queries: DataFrame, members: DataFrame, cell_index: CellIndex, k: int
) -> DataFrame:
    """Return the exact ``k`` nearest members for each query.

    A first pass over the query's own cell gives an upper bound on its k-th distance, which prunes most other cells.
    In the remaining cells, the bound still filters hits before they are shuffled and sorted.
    """

    def select_initial_cells(batch: pa.RecordBatch) -> np.ndarray:
        return cell_index.closest(to_matrix(batch["vector"]), 1, k)

    def select_remaining_cells(batch: pa.RecordBatch) -> np.ndarray:
        return cell_index.within(
            to_matrix(batch["vector"]), batch["reach"].to_numpy()
        ) & ~select_initial_cells(batch)

    initial_hits = checkpoint(
        _top_k_hits(
            _search_cells(queries, members, cell_index, k, select_initial_cells), k
        )
    )
    bounds = initial_hits.groupBy("query_id").agg(
        sqrt(F.max("distance")).alias("reach")
    )
    extra_hits = _search_cells(
        queries.join(bounds, "query_id"),
        members,
        cell_index,
        k,
        select_remaining_cells,
        in_reach=True,
    )
    return _top_k_hits(initial_hits.drop("place").union(extra_hits), k)


def search_grid(
    points: DataFrame, grid: Grid, k: int, early_exit_distance: float = 0.0
) -> DataFrame:
    """Return the ``k`` nearest points within ``grid.width`` of each ``(neighbor_id, vector)`` row, including itself.

    Each row first searches its own grid partition (``piece``). It stops there if it finds ``k`` hits within the
    squared distance ``early_exit_distance``, so fewer rows are shuffled when the points are dense.
    """
    queries = points.select(
        col("neighbor_id").alias("query_id"), "vector", col("piece").alias("own")
    )
    schema = _hit_schema(queries, points)
    max_distance = grid.width**2

    def search_partition(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _top_k_in_tile(
                table.append_column("query_id", table["neighbor_id"]), table, k
            )
        )

    initial_hits = checkpoint(
        points.groupBy("piece").applyInArrow(search_partition, schema)
    )
    bound = least(when(count("*") == k, F.max("distance")), lit(math.inf))
    pending_bounds = (
        initial_hits.groupBy("query_id")
        .agg(bound.alias("bound"))
        .filter(col("bound") > early_exit_distance)
    )
    pending_queries = queries.join(pending_bounds, "query_id").withColumn(
        "reach", sqrt(least("bound", lit(max_distance)))
    )
    extra_hits = grid.visit(
        pending_queries, points, "piece", partial(_top_k_in_tile, k=k), schema
    )
    return _top_k_hits(
        initial_hits.union(extra_hits).filter(col("distance") <= max_distance), k
    )


def scan_nearest(sample: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Return the exact ``k`` nearest members for a sample of queries, using one brute-force scan.

    The sample is collected and sent to every task, so its size must be bounded.
    """
    query_table = sample.select("query_id", "vector").toArrow()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in coalesce_batches(batches, TILE_ROWS):
            yield from _top_k_in_tile(query_table, tile, k)

    return _top_k_hits(
        members.select("neighbor_id", "vector").mapInArrow(
            scan, _hit_schema(sample, members)
        ),
        k,
    )


def calibrate_n_probes(
    queries: DataFrame, members: DataFrame, cell_index: CellIndex, k: int, recall: float
) -> int:
    """Estimate from a sample of queries how many cells must be probed to achieve the target ``recall``."""
    n_queries = queries.count()
    if n_queries == 0:
        return 1
    sample = checkpoint(
        bounded_sample(queries, "query_id", CALIBRATION_QUERIES, n_queries)
    )
    ground_truth = scan_nearest(sample, members, k).join(
        sample.withColumnRenamed("vector", "asked"), "query_id"
    )
    pairs = (
        members.join(broadcast(ground_truth), "neighbor_id")
        .select("asked", "vector")
        .toArrow()
    )
    return cell_index.cells_needed(*map(to_matrix, pairs.columns), recall)


def count_comparisons(
    queries: DataFrame, cell_index: CellIndex, k: int, cells: int
) -> DataFrame:
    """Count the members each ``query_id`` is ``compared`` with when probing its ``cells`` nearest cells."""

    def count_probed_members(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [
            cell_index.closest(to_matrix(batch["vector"]), cells, k) @ cell_index.sizes
        ]

    return map_batches(
        queries,
        count_probed_members,
        "compared bigint",
        ["query_id"],
        MAX_MATRIX_ENTRIES // len(cell_index.sizes) + 1,
    )


def search_index(
    queries: DataFrame,
    members: DataFrame,
    cell_index: CellIndex | None,
    k: int,
    recall: float | None = None,
    cells: int | None = None,
) -> DataFrame:
    """Like ``knn_join``, but for members already partitioned into cells, so no index is fitted.

    If given, ``cells`` is the number of nearest cells each query probes. Otherwise that number is calibrated
    for ``recall``, which costs one scan of all members. If neither is given, the search is exact.
    """
    queries = queries.select("query_id", "vector")

    def select_nearest_cells(batch: pa.RecordBatch) -> np.ndarray:
        return cell_index.closest(to_matrix(batch["vector"]), cells, k)

    if cell_index is None:
        hits = create_local_df(
            queries.sparkSession, [], f"{_hit_schema(queries, members)}, place int"
        )
    elif recall is None and cells is None:
        hits = search_exact(queries, members, cell_index, k)
    else:
        cells = cells or calibrate_n_probes(queries, members, cell_index, k, recall)
        hits = _top_k_hits(
            _search_cells(queries, members, cell_index, k, select_nearest_cells), k
        )
    return hits.select("query_id", "place", "neighbor_id", "distance")


def knn_join(
    queries: DataFrame, corpus: DataFrame, k: int, recall: float | None = None
) -> DataFrame:
    """Find the ``k`` nearest ``(neighbor_id, vector)`` rows of ``corpus`` for each ``(query_id, vector)`` row.

    Returns ``query_id``, ``place`` (the rank), ``neighbor_id`` and the squared Euclidean ``distance``. Ties go to
    the smaller id. The search is exact by default, and approximate if a target ``recall`` is given.
    """
    # Among duplicate vectors, only the k smallest ids can be returned, so drop the rest before indexing.
    candidates = top_k(
        with_fingerprint(corpus, "vector"), ["neighbor_id"], k, FINGERPRINT_COLUMNS
    )
    return search_index(
        queries,
        *partition_into_cells(checkpoint(candidates.select("neighbor_id", "vector"))),
        k,
        recall,
    )


def knn_self_join(
    vectors: DataFrame, id_column: str, vector: str, k: int, recall: float | None = None
) -> DataFrame:
    """Run ``knn_join`` on a DataFrame against itself, excluding self-matches."""
    rows = vectors.select(id_column, vector)
    # Every row matches itself, so the recall over all k + 1 hits must be higher than the requested recall.
    adjusted_recall = None if recall is None else (recall * k + 1) / (k + 1)
    hits = knn_join(
        rows.toDF("query_id", "vector"),
        rows.toDF("neighbor_id", "vector"),
        k + 1,
        adjusted_recall,
    )
    non_self_hits = _top_k_hits(hits.filter(col("query_id") != col("neighbor_id")), k)
    return non_self_hits.withColumnRenamed("query_id", id_column)
