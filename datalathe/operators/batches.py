"""Convert between Arrow batches and NumPy arrays inside tasks, and aggregate fixed-size task results."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor
from pyspark.sql.types import StructType

from datalathe.runtime import get_num_partitions

Arrays = Sequence[np.ndarray]

FAN_IN, FAN_IN_BYTES = 32, 128 * 2**20
BATCH_ROWS = 2048
MAX_MATRIX_ENTRIES = 2**19


def to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return (
        lists.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(dtype, copy=False)
        .reshape(len(lists), -1)
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an array column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _make_distance_fn(right: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that computes squared distances to the rows of ``right`` with one matrix product.

    Inputs are centred to limit floating-point error.
    """
    origin = right.mean(axis=0)
    centred = right - origin
    factors = np.vstack(
        [-2 * centred.T, np.einsum("ij,ij->i", centred, centred), np.ones(len(right))]
    )

    def compute_distances(left: np.ndarray) -> np.ndarray:
        left = left - origin
        distances = (
            np.column_stack(
                [left, np.ones(len(left)), np.einsum("ij,ij->i", left, left)]
            )
            @ factors
        )
        return np.abs(distances, out=distances)

    return compute_distances


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of two small matrices."""
    return _make_distance_fn(right)(left)


def iter_batch_distances(
    rows: pa.Table, tile: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each batch of ``rows`` with a size-bounded matrix of squared distances from ``vector`` to ``tile``."""
    distance_fn = _make_distance_fn(tile)
    for batch in split_batches(
        rows.combine_chunks().to_batches(), max(1, MAX_MATRIX_ENTRIES // len(tile))
    ):
        yield batch, distance_fn(to_matrix(batch["vector"]))


def nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centre for each vector."""
    blocks = np.array_split(
        vectors, math.ceil(len(vectors) * len(centres) / MAX_MATRIX_ENTRIES)
    )
    return np.concatenate(
        [
            distances.argmin(axis=1)
            for distances in map(_make_distance_fn(centres), blocks)
        ]
    )


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of scores to probabilities."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def serialize_arrays(arrays: Arrays) -> bytes:
    """Serialize a sequence of arrays to a single binary value."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array)
    return buffer.getvalue()


def deserialize_arrays(blob: bytes) -> list[np.ndarray]:
    """Deserialize the output of ``serialize_arrays``."""
    buffer, arrays = io.BytesIO(blob), []
    while buffer.tell() < len(blob):
        arrays.append(np.load(buffer))
    return arrays


def split_batches(
    batches: Iterable[pa.RecordBatch], rows: int = BATCH_ROWS
) -> Iterator[pa.RecordBatch]:
    """Split into non-empty batches of at most ``rows`` rows, to bound the memory used by wide matrices."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Combine batches into non-empty tables, yielding each as soon as it has at least ``rows`` rows."""
    buffered: list[pa.RecordBatch] = []
    for batch in split_batches(batches, rows):
        buffered.append(batch)
        if sum(map(len, buffered)) >= rows:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)


def map_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    keep: Sequence[str] = (),
    rows: int = BATCH_ROWS,
) -> DataFrame:
    """Return the ``keep`` columns followed by the ``schema`` columns, which ``batch_fn`` computes per batch."""
    output_schema = StructType(
        [*(df.schema[name] for name in keep), *StructType.fromDDL(schema)]
    ).toNullable()
    names = output_schema.names

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, rows):
            yield pa.record_batch(
                [*(batch[name] for name in keep), *batch_fn(batch)], names=names
            )

    return df.mapInArrow(map_partition, output_schema)


def _sum_partials(partials: Iterable[Arrays]) -> list[np.ndarray] | None:
    total = None
    for partial in partials:
        total = (
            list(partial)
            if total is None
            else [a + b for a, b in zip(total, partial, strict=True)]
        )
    return total


def _sum_serialized_partials(rows: pa.Table) -> list[np.ndarray] | None:
    return _sum_partials(
        deserialize_arrays(blob.as_py()) for blob in rows.sort_by("slot")["arrays"]
    )


def sum_over_tasks(
    df: DataFrame,
    partials_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Arrays]],
    n_bytes: int = 1,
) -> list[np.ndarray] | None:
    """Sum the fixed-size arrays that ``partials_fn`` yields across all tasks, or return ``None`` if there are none.

    Task totals are combined by tree aggregation in a deterministic order, with at most ``FAN_IN`` inputs per step.
    Given ``n_bytes``, the size of one total, the fan-in is also capped to fit ``FAN_IN_BYTES``, with a minimum of two.
    ``df`` should be a scan or a checkpoint, because its partitions are counted first.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = _sum_partials(partials_fn(split_batches(batches)))
        if total is not None:
            yield pa.record_batch(
                {
                    "slot": [TaskContext.get().partitionId()],
                    "arrays": [serialize_arrays(total)],
                }
            )

    def sum_group(rows: pa.Table) -> pa.Table:
        return pa.table(
            {
                "slot": rows["group"][:1],
                "arrays": [serialize_arrays(_sum_serialized_partials(rows))],
            }
        )

    schema = "slot bigint, arrays binary"
    fan_in = max(2, min(FAN_IN, FAN_IN_BYTES // n_bytes))
    totals = df.mapInArrow(sum_partition, schema)
    n_slots = get_num_partitions(df)
    while n_slots > fan_in:
        totals = totals.withColumn("group", floor(col("slot") / fan_in))
        totals = totals.groupBy("group").applyInArrow(sum_group, schema)
        n_slots = math.ceil(n_slots / fan_in)
    return _sum_serialized_partials(totals.toArrow())


def sum_over_batches(
    df: DataFrame, summarize: Callable[[pa.RecordBatch], Arrays]
) -> list[np.ndarray] | None:
    """Sum the fixed-size arrays that ``summarize`` returns for each batch; see ``sum_over_tasks``."""
    return sum_over_tasks(df, lambda batches: map(summarize, batches))
