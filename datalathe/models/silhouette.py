"""Approximate mean silhouette scores (Euclidean distance) to a given tolerance, without comparing all pairs.

The tolerance ``t`` sets the size of two seeded samples. About ``(2 / t) ** 2`` rows are scored per mean; since a
silhouette lies between -1 and 1, the standard error is at most ``t / 2``. Each scored row is compared with a reference
sample (``panels``) of about ``(1 / t) ** 2`` members per cluster. The mean distance from a cluster's centre to its
members is computed exactly and used as a control variate: only the difference between the row's distance and the
centre's is estimated from the sample. By the triangle inequality that difference never exceeds the mean distance
itself, so the relative standard error stays below ``t`` even with extreme outliers. The number of scored rows is
bounded and the reference samples are a subset of the table, so the cost is linear in the row count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    when,
)

from datalathe.functions.numeric import safe_divide, seeded_uniform
from datalathe.operators.batches import map_batches, to_matrix, iter_batch_distances
from datalathe.operators.joins import join_lookup
from datalathe.operators.tiling import JoinSide, meet_in_tiles
from datalathe.runtime import checkpoint, collect_at_most

TOLERANCE = 0.02
TILE_POINTS = 8192
MAX_RUNS = 10_000

_SCORED_COLUMNS = ("run", "id", "cluster", "group_rows")


def _distances_to_centre(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [
        np.linalg.norm(to_matrix(batch["vector"]) - to_matrix(batch["centre"]), axis=1)
    ]


def _mean_distances(points: pa.Table, panels: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield each point's mean intra-cluster (``own``) and nearest-cluster (``other``) distance within this tile."""
    panels = panels.sort_by("cluster")
    ref_vectors = to_matrix(panels["vector"])
    clusters, starts, n_sampled = np.unique(
        panels["cluster"].to_numpy(), return_index=True, return_counts=True
    )
    size, radius = (panels[name].to_numpy()[starts] for name in ("size", "mean_offset"))
    correction = np.where(
        n_sampled < size,
        radius - np.add.reduceat(panels["offset"].to_numpy(), starts) / n_sampled,
        0,
    )
    for batch, sq_dists in iter_batch_distances(points, ref_vectors):
        sq_dists[sq_dists < 1e-14 * sq_dists.max(axis=1, keepdims=True)] = 0
        means = np.maximum(
            np.add.reduceat(np.sqrt(sq_dists, out=sq_dists), starts, axis=1) / n_sampled
            + correction,
            0,
        )
        is_own_cluster = (
            batch["cluster"].to_numpy(zero_copy_only=False)[:, None] == clusters
        )
        intra = np.where(
            is_own_cluster & (size > 1), means * size / np.maximum(size - 1, 1), np.inf
        ).min(axis=1)
        inter = np.where(is_own_cluster, np.inf, means).min(axis=1)
        distances = {
            "own": pa.array(intra, mask=np.isinf(intra)),
            "other": pa.array(inter, mask=np.isinf(inter)),
        }
        yield pa.record_batch(
            {name: batch[name] for name in _SCORED_COLUMNS} | distances
        )


def silhouette_values(
    labelled: DataFrame,
    by: Sequence[str] = ("run",),
    tolerance: float = TOLERANCE,
    seed: int = 42,
) -> DataFrame:
    """Compute the ``silhouette`` of enough ``(run int, id, cluster, vector)`` rows to estimate each ``by`` group's mean.

    Each run is one clustering, and ``group_rows`` is the size of the row's group before sampling.
    A point in a singleton cluster scores 0, and all points of a run with only one cluster score null.
    """
    cluster_keys = ["run", "cluster"]
    (n_dims,) = labelled.select(F.size("vector")).first() or (1,)
    centre = array(*(avg(get("vector", i)) for i in range(n_dims)))
    centres = labelled.groupBy(*cluster_keys).agg(
        count("*").alias("size"), centre.alias("centre")
    )
    centres = centres.join(
        centres.groupBy(*by).agg(F.sum("size").alias("group_rows")), list(by)
    )
    with_centres = join_lookup(labelled, centres, cluster_keys)
    keep_columns = [*_SCORED_COLUMNS, "vector", "size"]
    points = checkpoint(
        map_batches(with_centres, _distances_to_centre, "offset double", keep_columns)
    )
    radii = points.groupBy(*cluster_keys).agg(avg("offset").alias("mean_offset"))
    is_reference = seeded_uniform(seed, "id") * col("size") <= tolerance**-2
    is_scored = (
        seeded_uniform(seed + 1, "id") * col("group_rows") <= (2 / tolerance) ** 2
    )

    counts_df = points.groupBy("run").agg(count_if(is_scored), count_if(is_reference))
    counts = collect_at_most(counts_df, MAX_RUNS, "clusterings")
    scored = JoinSide(
        points.filter(is_scored).drop("size", "offset"), TILE_POINTS, "id"
    )
    # Partition by cluster so that each cluster's reference sample is never split across tiles.
    references = JoinSide(
        points.filter(is_reference).join(radii, cluster_keys), TILE_POINTS, "cluster"
    )
    schema = (
        points.select(*_SCORED_COLUMNS).schema.toNullable().toDDL()
        + ", own double, other double"
    )
    distances = meet_in_tiles(
        scored,
        references,
        "run",
        {row.run: row[1:] for row in counts},
        _mean_distances,
        schema,
    )
    a, b = F.min("own"), F.min("other")
    score = when(b.isNotNull(), coalesce(safe_divide(b - a, greatest(a, b)), lit(0.0)))
    return distances.groupBy(*_SCORED_COLUMNS).agg(score.alias("silhouette"))


def silhouette(
    labelled: DataFrame,
    by: Sequence[str] = ("run",),
    tolerance: float = TOLERANCE,
    seed: int = 42,
) -> DataFrame:
    """Return the exact row count ``n`` and the mean ``silhouette`` per run, or per run and cluster."""
    grouped = silhouette_values(labelled, by, tolerance, seed).groupBy(
        *by, col("group_rows").alias("n")
    )
    return grouped.agg(avg("silhouette").alias("silhouette"))
