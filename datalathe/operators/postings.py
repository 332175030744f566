"""Exact nearest-neighbour search over sparse vectors, using an inverted index with score-bound pruning.

Deduplicated vectors are packed into segments by their maximum absolute weight. A segment stores one bitmap posting
list per dimension, and each list's maximum weight bounds that dimension's contribution to a dot product. Given a
distance threshold, these bounds determine the minimum number of dimensions a hit must share with the query. A
bit-sliced sum of the bitmaps counts shared dimensions for 64 vectors at a time, and only vectors that meet the
minimum are scored.

Vectors with the largest overlap are scored first to tighten the threshold. Each query is paired with each segment
once, in bounded-size tiles, so a frequent dimension does not become a hot key. Counting overlaps is still
O(queries * vectors).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_remove,
    avg,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    lit,
    log2,
    struct,
)

from datalathe.operators.batches import (
    MAX_MATRIX_ENTRIES,
    coalesce_batches,
    split_batches,
    map_batches,
    serialize_arrays,
    to_matrix,
    deserialize_arrays,
)
from datalathe.operators.joins import FINGERPRINT_COLUMNS, join_lookup, with_fingerprint
from datalathe.operators.ordering import top_k
from datalathe.operators.tiling import JoinSide, meet_in_tiles
from datalathe.runtime import checkpoint, get_parallelism

SEGMENT_VECTORS = 2048
TILE_SEGMENTS, TILE_QUERIES = 128, 65_536
QUERY_BATCH_SIZE = 1024
BANDS_PER_DOUBLING = 6
# If a query has more than DENSITY_FACTOR * k candidates in a segment, those with the largest overlap are scored first.
DENSITY_FACTOR = 8
_ROUNDING_TOLERANCE = 1e-9


class InvertedIndex(NamedTuple):
    """An index of sparse vectors: ``segments`` holds ``entries`` and ``postings``; ``members`` maps ids to fingerprints."""

    segments: DataFrame
    members: DataFrame

    def union(self, other: InvertedIndex) -> InvertedIndex:
        """Merge two indexes. Segments are independent, so nothing is rebuilt."""
        return InvertedIndex(*map(DataFrame.unionByName, self, other))


def nonzero_fraction(corpus: DataFrame) -> float:
    """Return the fraction of nonzero elements in the ``vector`` column."""
    return (
        corpus.agg(avg(F.size(array_remove("vector", 0.0)) / F.size("vector"))).first()[
            0
        ]
        or 0.0
    )


def _pack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in coalesce_batches(batches, SEGMENT_VECTORS):
        band_boundaries = np.flatnonzero(np.diff(rows["band"].to_numpy())) + 1
        for start, stop in pairwise([0, *band_boundaries, rows.num_rows]):
            weights = to_matrix(rows["vector"][start:stop], np.float32).T
            bitmaps = np.packbits(
                np.pad(weights != 0, ((0, 0), (0, (start - stop) % 64))), axis=1
            )
            entries = pa.ListArray.from_arrays(
                [0, stop - start], rows["entry"][start:stop].combine_chunks()
            )
            # If every vector is a scaled binary vector, store just one weight per vector.
            max_weights = weights.max(axis=0, keepdims=True)
            nonzero = (
                max_weights
                if ((weights == max_weights) | (weights == 0)).all()
                else weights[weights != 0]
            )
            postings = serialize_arrays([np.ascontiguousarray(bitmaps), nonzero])
            yield pa.record_batch({"entries": entries, "postings": [postings]})


def build_index(corpus: DataFrame) -> InvertedIndex:
    """Build an index from ``(neighbor_id, vector)`` rows of float32 vectors. Duplicate vectors are indexed once."""
    fingerprinted = with_fingerprint(corpus, "vector")
    entry = struct(
        F.min("neighbor_id").alias("first_id"),
        *FINGERPRINT_COLUMNS,
        count("*").alias("copies"),
    )
    deduplicated = fingerprinted.groupBy(*FINGERPRINT_COLUMNS).agg(
        entry.alias("entry"), F.first("vector").alias("vector")
    )
    max_abs_weight = greatest(
        array_max("vector"), -array_min("vector"), lit(math.ulp(0))
    )
    banded = deduplicated.select(
        "entry",
        "vector",
        floor(BANDS_PER_DOUBLING * log2(max_abs_weight)).alias("band"),
    )
    schema = f"entries array<{banded.schema['entry'].dataType.simpleString()}>, postings binary"
    # Each segment adds a fixed cost per query, so co-locate the rows of each band to fill its segments.
    rebalanced = banded.hint("rebalance", "band").sortWithinPartitions(
        "band", "entry.first_id"
    )
    return InvertedIndex(
        rebalanced.mapInArrow(_pack_segments, schema), fingerprinted.drop("vector")
    )


def _to_sparse_queries(batch: pa.RecordBatch) -> list[pa.Array]:
    vectors = to_matrix(batch["vector"])
    rows, dims = np.nonzero(vectors)
    offsets = np.searchsorted(rows, np.arange(len(vectors) + 1)).astype(np.int32)
    return [
        pa.ListArray.from_arrays(offsets, array)
        for array in (dims.astype(np.int32), vectors[rows, dims])
    ]


class _QueryBatch:
    """A batch of sparse queries, stored as zero-padded nonzero ``values`` and their dimension indices (``slots``).

    Also tracks the ``distances`` and ``ranks`` of each query's best hits so far, and the distance threshold
    (``reach``) that a new hit must not exceed.
    """

    def __init__(self, batch: pa.RecordBatch, k: int):
        n = len(batch)
        lengths = batch["slots"].value_lengths().to_numpy()
        mask = np.arange(max(1, lengths.max())) < lengths[:, None]
        self.slots = np.zeros(mask.shape, np.intp)
        self.values = np.zeros(mask.shape)
        self.slots[mask], self.values[mask] = (
            batch[name].flatten().to_numpy() for name in ("slots", "values")
        )
        self.squares = np.square(self.values).sum(axis=1)
        self.distances = np.full((n, k), np.inf)
        self.ranks = np.zeros((n, k), np.intp)
        self.reach = np.full(n, np.inf)
        self.compared = np.zeros(n, np.int64)

    def offer(
        self,
        rows: np.ndarray,
        distances: np.ndarray,
        ranks: np.ndarray,
        duplicate_counts: np.ndarray,
    ) -> None:
        """Merge candidates into each query's top k. The rank of a vector's id breaks ties and indexes ``duplicate_counts``."""
        np.add.at(self.compared, rows, duplicate_counts[ranks])
        if not (in_range := distances <= self.reach[rows]).any():
            return
        updated_rows = np.unique(rows[in_range])
        k = self.ranks.shape[1]
        rows = np.append(updated_rows.repeat(k), rows[in_range])
        distances = np.append(self.distances[updated_rows], distances[in_range])
        ranks = np.append(self.ranks[updated_rows], ranks[in_range])
        order = np.lexsort((ranks, distances, rows))
        top_indices = order[
            np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(k)
        ]
        self.distances[updated_rows], self.ranks[updated_rows] = (
            distances[top_indices],
            ranks[top_indices],
        )
        self.reach[updated_rows] = np.where(
            duplicate_counts[ranks[top_indices]].cumsum(axis=1) >= k,
            distances[top_indices],
            np.inf,
        ).min(axis=1)


def _bit_sliced_sum(bitmaps: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Count the bitmaps that set each bit, returning bit slices with the least significant first. Mutates the inputs."""
    bit_slices = []
    while bitmaps:
        pending, bitmaps = iter(bitmaps), []
        bit_slice = next(pending)
        for first in pending:
            carry = bit_slice & first
            bit_slice ^= first
            if (second := next(pending, None)) is not None:
                carry |= np.bitwise_and(bit_slice, second, out=first)
                bit_slice ^= second
            bitmaps.append(carry)
        bit_slices.append(bit_slice)
    return bit_slices


def _at_least_bitmap(
    bit_slices: list[np.ndarray], min_counts: np.ndarray
) -> np.ndarray:
    """Return a bitmap per row of the counts that are at least ``min_counts``.

    A count meets the minimum if adding the minimum's two's complement overflows.
    """
    complement = np.maximum(2 ** len(bit_slices) - min_counts, 0)[:, None]
    carry = np.zeros_like(bit_slices[0])
    for position, bit_slice in enumerate(bit_slices):
        addend = (-(complement >> position & 1)).view(np.uint64)
        carry = (bit_slice & carry) | (addend & (bit_slice | carry))
    carry[min_counts <= 0] = ~np.uint64(0)
    return carry


def _top_k_bitmap(
    bit_slices: list[np.ndarray], candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return a bitmap per row of the ``k`` highest counts among ``candidates``, including ties."""
    above = np.zeros_like(candidates)
    tied = candidates
    for bit_slice in reversed(bit_slices):
        higher = above | (tied & bit_slice)
        has_k = np.bitwise_count(higher).sum(axis=1, keepdims=True) >= k
        above = np.where(has_k, above, higher)
        tied = tied & np.where(has_k, bit_slice, ~bit_slice)
    return above | tied


def _set_bit_positions(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words = np.flatnonzero(bitmaps != 0)
    bits = np.flatnonzero(np.unpackbits(bitmaps.take(words).view(np.uint8)).view(bool))
    return np.divmod(64 * words[bits >> 6] + (bits & 63), 64 * bitmaps.shape[1])


class _Segment:
    """The posting lists of one index segment, plus an empty sentinel list that query padding maps to."""

    def __init__(self, postings: bytes, size: int):
        bitmaps, nonzero = deserialize_arrays(postings)
        nonzero_mask = np.unpackbits(bitmaps, axis=1, count=size).view(bool)
        if nonzero.ndim == 2:
            self.weights = nonzero_mask * nonzero
        else:
            self.weights = np.zeros(nonzero_mask.shape, np.float32)
            self.weights[nonzero_mask] = nonzero
        self.squares = np.square(self.weights, dtype=float).sum(axis=0)
        self.peaks = np.abs(self.weights).max(axis=1)
        self.lists = np.pad(bitmaps, ((0, 1), (0, 0))).view(np.uint64)
        self.everyone = np.packbits(np.arange(8 * bitmaps.shape[1]) < size).view(
            np.uint64
        )

    def _needed(self, query_batch: _QueryBatch, rows: np.ndarray | slice) -> np.ndarray:
        """Return how many dimensions a vector must share with each selected query to meet its distance threshold."""
        bounds = np.sort(
            np.abs(query_batch.values[rows]) * self.peaks[query_batch.slots[rows]]
        )[:, ::-1].cumsum(axis=1)
        min_dot_product = (
            (query_batch.squares[rows] + self.squares.min()) * (1 - _ROUNDING_TOLERANCE)
            - query_batch.reach[rows]
        ) / 2
        return (bounds < min_dot_product[:, None]).sum(axis=1) + (min_dot_product > 0)

    def candidates(
        self, query_batch: _QueryBatch, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, vector) index pairs: the largest overlaps first, then any that may meet the updated threshold."""
        bit_slices = _bit_sliced_sum(
            self.lists.take(dims, axis=0)
            for dims in np.where(query_batch.values != 0, query_batch.slots, -1).T
        )
        candidate_bitmap = (
            _at_least_bitmap(bit_slices, self._needed(query_batch, slice(None)))
            & self.everyone
        )
        if len(
            dense_rows := np.flatnonzero(
                np.bitwise_count(candidate_bitmap).sum(axis=1) > DENSITY_FACTOR * k
            )
        ):
            bit_slices = [bit_slice[dense_rows] for bit_slice in bit_slices]
            top_bitmap = _top_k_bitmap(bit_slices, candidate_bitmap[dense_rows], k)
            rows, columns = _set_bit_positions(top_bitmap)
            yield dense_rows[rows], columns
            candidate_bitmap[dense_rows] &= ~top_bitmap & _at_least_bitmap(
                bit_slices, self._needed(query_batch, dense_rows)
            )
        yield _set_bit_positions(candidate_bitmap)

    def distances(
        self, query_batch: _QueryBatch, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Compute the squared Euclidean distances of the given (query, vector) index pairs."""
        chunks = np.array_split(
            np.arange(len(rows)),
            len(rows) * query_batch.slots.shape[1] // MAX_MATRIX_ENTRIES + 1,
        )
        dot_products = [
            (
                self.weights[query_batch.slots[rows[chunk]], columns[chunk, None]]
                * query_batch.values[rows[chunk]]
            ).sum(axis=1)
            for chunk in chunks
        ]
        return np.maximum(
            query_batch.squares[rows]
            + self.squares[columns]
            - 2 * np.concatenate(dot_products),
            0,
        )


def _search_tile(
    queries: pa.Table, segments: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` hits. Its first hit holds the number of vectors ``compared``, including duplicates."""
    entries = pc.list_flatten(segments["entries"]).combine_chunks()
    sizes = pc.list_value_length(segments["entries"])
    id_order = pc.sort_indices(
        pa.table({"id": entries.field("first_id")}), [("id", "ascending")]
    ).to_numpy()
    ranks = np.split(np.argsort(id_order), np.cumsum(sizes)[:-1])
    duplicate_counts = entries.field("copies").to_numpy()[id_order]
    sorted_queries = queries.take(
        pc.sort_indices(pc.list_value_length(queries["slots"]))
    )
    batches = list(
        split_batches(sorted_queries.combine_chunks().to_batches(), QUERY_BATCH_SIZE)
    )
    query_batches = [_QueryBatch(batch, k) for batch in batches]
    # Process segments in a fixed order so the comparison count is deterministic.
    for i in np.argsort([segment_ranks.min() for segment_ranks in ranks]):
        segment = _Segment(segments["postings"][i].as_py(), len(ranks[i]))
        for query_batch in query_batches:
            for rows, columns in segment.candidates(query_batch, k):
                query_batch.offer(
                    rows,
                    segment.distances(query_batch, rows, columns),
                    ranks[i][columns],
                    duplicate_counts,
                )
    for batch, query_batch in zip(batches, query_batches, strict=True):
        rows, positions = hit_indices = np.nonzero(np.isfinite(query_batch.distances))
        hits = {
            "query_id": batch["query_id"].take(rows),
            "entry": entries.take(id_order[query_batch.ranks[hit_indices]]),
        }
        counts = query_batch.compared[rows] * (positions == 0)
        yield pa.record_batch(
            {**hits, "distance": query_batch.distances[hit_indices], "compared": counts}
        )


def search_postings(queries: DataFrame, index: InvertedIndex, k: int) -> DataFrame:
    """Find the exact ``k`` nearest index members for each ``(query_id, vector)`` row.

    ``queries`` must be read from storage or checkpointed.

    Returns ``query_id``, ``place`` (the rank), ``neighbor_id``, the squared Euclidean ``distance``, and the number
    of members that the query was ``compared`` with. Ties go to the smaller id.
    """
    queries = queries.select("query_id", "vector")
    segments = index.segments
    n_queries = queries.count()
    n_segments = segments.count()
    query_id_type = queries.schema["query_id"].dataType
    entry_type = segments.schema["entries"].dataType.elementType
    schema = f"query_id {query_id_type.simpleString()}, entry {entry_type.simpleString()}, distance double, compared bigint"
    index_side = JoinSide(
        segments.withColumns({"all": lit(0), "first": get("entries", 0)}),
        TILE_SEGMENTS,
        "first",
    )
    queries_per_tile = min(TILE_QUERIES, n_queries // get_parallelism(queries) + 1)
    sparse_queries = map_batches(
        queries,
        _to_sparse_queries,
        "slots array<int>, values array<double>",
        ["query_id"],
    )
    query_side = JoinSide(
        sparse_queries.withColumn("all", lit(0)), queries_per_tile, "query_id"
    )
    sizes = (n_queries, n_segments)
    tile_hits = checkpoint(
        meet_in_tiles(
            query_side,
            index_side,
            "all",
            {0: sizes},
            partial(_search_tile, k=k),
            schema,
        )
    )

    counts = tile_hits.groupBy("query_id").agg(F.sum("compared").alias("compared"))
    nearest = top_k(
        tile_hits.drop("compared"), ["distance", "entry.first_id"], k, ["query_id"]
    )
    hits = checkpoint(
        nearest.select("query_id", "entry.*", "distance").join(counts, "query_id")
    )
    matched_members = join_lookup(
        index.members,
        hits.select(*FINGERPRINT_COLUMNS).distinct(),
        FINGERPRINT_COLUMNS,
        "left_semi",
        rescan=True,
    )
    ids = (
        top_k(matched_members, ["neighbor_id"], k, FINGERPRINT_COLUMNS)
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(collect_list("neighbor_id"))
    )
    hits_with_ids = join_lookup(
        hits, ids.toDF(*FINGERPRINT_COLUMNS, "ids"), FINGERPRINT_COLUMNS, rescan=True
    )
    ranked = top_k(
        hits_with_ids.withColumn("neighbor_id", explode("ids")),
        ["distance", "neighbor_id"],
        k,
        ["query_id"],
    )
    return ranked.select("query_id", "place", "neighbor_id", "distance", "compared")
