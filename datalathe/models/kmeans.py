"""k-means with multiple restarts that share each pass over the data.

MLlib fits one run at a time, so 20 restarts for each of seven values of k would scan the table thousands of times.
Here each run first converges on its own weighted sample. Each Lloyd iteration over the full data then
updates the centres of all unconverged runs in a single pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    map_from_arrays,
    sequence,
    sort_array,
    sqrt,
    var_pop,
)

from datalathe.functions.columns import constant_array
from datalathe.functions.numeric import seeded_uniform
from datalathe.functions.tensors import squared_distance, vector_sum
from datalathe.operators.batches import (
    from_matrix,
    map_batches,
    nearest_centres,
    squared_distances,
    sum_over_batches,
    to_matrix,
)
from datalathe.operators.linalg import Moments, vector_moments
from datalathe.operators.tiling import group_by_task
from datalathe.runtime import checkpoint, num_tasks_for_rows

INIT_SAMPLE_SIZE = 2048
MAX_ITERATIONS = 300
# A run has converged when the total squared shift of its centres is within this fraction of the mean variance.
TOLERANCE = 1e-4
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 1000, 200_000


def _lloyd_sums(
    vectors: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return one row per centre: the weighted sum of its assigned vectors, their total weight and their cost."""
    distances = squared_distances(vectors, centres)
    membership = np.eye(len(centres))[distances.argmin(axis=1)] * weights[:, None]
    return np.column_stack(
        [
            membership.T @ vectors,
            membership.sum(axis=0),
            (membership * distances).sum(axis=0),
        ]
    )


def _update_centres(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return np.divide(
        sums[:, :-2], sums[:, -2:-1], out=centres.copy(), where=sums[:, -2:-1] > 0
    )


def _kmeans_plus_plus(
    sample: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007) on the sample, then Lloyd iterations to convergence."""
    centres = sample[rng.choice(len(sample), 1, p=weights / weights.sum())]
    costs = np.square(sample - centres).sum(axis=1) * weights
    while len(centres) < k:
        candidates = sample[
            rng.choice(len(sample), 2 + int(math.log(k)), p=costs / costs.sum())
        ]
        candidate_costs = np.minimum(
            costs, np.square(sample - candidates[:, None]).sum(axis=2) * weights
        )
        best_idx = candidate_costs.sum(axis=1).argmin()
        centres = np.vstack([centres, candidates[best_idx]])
        costs = candidate_costs[best_idx]
    for _ in range(MAX_ITERATIONS):
        centres, prev_centres = (
            _update_centres(centres, _lloyd_sums(sample, weights, centres)),
            centres,
        )
        if np.array_equal(centres, prev_centres):
            break
    return centres[np.lexsort(centres.T)]


def _init_centres(
    points: DataFrame, moments: Moments, ks: Sequence[int], restarts: int, seed: int
) -> list[np.ndarray]:
    """Return the initial centres for every restart and k, capping k at the number of distinct points.

    Each restart draws its own priority sample from the whole table. Sampling favours points far from the mean
    (Bachem, Lucic and Krause, 2018), so that small clusters also get initial centres.
    """

    def fit_on_sample(table: pa.Table) -> pa.Table:
        table, restart = (
            table.sort_by([("priority", "descending")]),
            table["task"][0].as_py(),
        )
        threshold = (
            table["priority"][INIT_SAMPLE_SIZE].as_py()
            if table.num_rows > INIT_SAMPLE_SIZE
            else 0.0
        )
        top_rows = table.slice(0, INIT_SAMPLE_SIZE)
        weights = top_rows["weight"].to_numpy() * np.maximum(
            1, threshold / top_rows["importance"].to_numpy()
        )
        sample = to_matrix(top_rows["vector"])
        capped_ks = sorted({min(k, top_rows.num_rows) for k in ks})
        fitted = (
            _kmeans_plus_plus(
                sample, weights, k, np.random.default_rng([seed, k, restart])
            )
            for k in capped_ks
        )
        return pa.table({"centres": [centres.ravel() for centres in fitted]})

    sq_dist_to_mean = squared_distance(
        "vector", constant_array(moments.mean.tolist(), "double")
    )
    importance = col("weight") * (
        1 + sq_dist_to_mean / (float(moments.scatter.trace()) / moments.n or 1.0)
    )
    # Hash in single precision so a point's random draw is stable when scaling differs in the last digit between runs.
    uniform_draw = seeded_uniform(seed, "task", col("vector").cast("array<float>"))
    candidates_df = (
        points.withColumn("importance", importance)
        .withColumn("task", explode(sequence(lit(0), lit(restarts - 1))))
        .withColumn("priority", col("importance") / uniform_draw)
        .filter(col("priority") >= points.count() / (4 * INIT_SAMPLE_SIZE))
    )
    centres_df = group_by_task(candidates_df, restarts).applyInArrow(
        fit_on_sample, "centres array<double>"
    )
    return [
        np.reshape(row.centres, (-1, len(moments.mean)))
        for row in sorted(centres_df.collect())
    ]


def _run_lloyd_iteration(
    points: DataFrame, runs: Sequence[np.ndarray]
) -> list[np.ndarray]:
    def sum_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        vectors = to_matrix(batch["vector"])
        weights = batch["weight"].to_numpy()
        return [np.vstack([_lloyd_sums(vectors, weights, centres) for centres in runs])]

    return np.split(
        sum_over_batches(points, sum_batch)[0],
        np.cumsum([len(centres) for centres in runs])[:-1],
    )


def fit_kmeans(
    points: DataFrame, ks: Sequence[int], restarts: int, seed: int = 42
) -> dict[int, np.ndarray]:
    """Cluster the ``vector`` column and return, for each k, the centres of the lowest-cost of ``restarts`` runs."""
    moments = vector_moments(points, "vector")
    if moments is None or not ks:
        return {}
    deduped = points.groupBy("vector").agg(count("*").cast("double").alias("weight"))
    weighted_df = checkpoint(
        deduped.repartition(
            num_tasks_for_rows(moments.n, _MIN_TASK_ROWS, _MAX_TASK_ROWS), "vector"
        )
    )
    runs = _init_centres(weighted_df, moments, ks, restarts, seed)
    shift_threshold = TOLERANCE * moments.scatter.diagonal().mean() / moments.n
    sort_keys, active = {}, list(range(len(runs)))
    for _ in range(MAX_ITERATIONS):
        results, active = (
            zip(
                active,
                _run_lloyd_iteration(weighted_df, [runs[i] for i in active]),
                strict=True,
            ),
            [],
        )
        for i, sums in results:
            prev_centres, runs[i] = runs[i], _update_centres(runs[i], sums)
            sizes, costs = sums[:, -2:].T
            sort_keys[i] = (not sizes.all(), costs.sum())
            if np.square(runs[i] - prev_centres).sum() > shift_threshold:
                active.append(i)
        if not active:
            break
    best_by_k = {}
    for i in sorted(sort_keys, key=sort_keys.get):
        best_by_k.setdefault(len(runs[i]), runs[i])
    return best_by_k


def assign_clusters(points: DataFrame, centres: dict[int, np.ndarray]) -> DataFrame:
    """Return one row per point and ``k``, with the index of the nearest centre as ``cluster``."""
    ks = sorted(centres)

    def assign_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        vectors = to_matrix(batch["vector"])
        labels = np.array(
            [nearest_centres(vectors, centres[k]) for k in ks], dtype=np.int32
        )
        return [from_matrix(labels.reshape(len(ks), len(vectors)).T)]

    assigned = map_batches(
        points, assign_batch, "clusters array<int>", keep=points.columns
    )
    cluster_by_k = map_from_arrays(constant_array(ks, "int"), "clusters")
    return assigned.select(*points.columns, explode(cluster_by_k).alias("k", "cluster"))


def _coordinate_columns(centres: dict[int, np.ndarray]) -> Iterator[Column]:
    n_dims = max((matrix.shape[1] for matrix in centres.values()), default=1)
    return (get("vector", i) for i in range(n_dims))


def kmeans(
    points: DataFrame, id_column: str, k: int, restarts: int = 30, seed: int = 42
) -> DataFrame:
    """Return each point's ``cluster`` and ``distance`` to its centroid. Clusters are numbered by their lowest id."""
    centres = fit_kmeans(points, [k], restarts, seed)
    assigned = checkpoint(assign_clusters(points.select(id_column, "vector"), centres))
    summary = assigned.groupBy("cluster").agg(
        F.min(id_column), array(*map(avg, _coordinate_columns(centres)))
    )
    by_min_id = sorted(summary.collect(), key=lambda row: row[1])
    label = (
        array_position(
            constant_array((row[0] for row in by_min_id), "int"), col("cluster")
        )
        - 1
    ).cast("int")
    centroid = get(
        constant_array((row[2] for row in by_min_id), "array<double>"), label
    )
    distance = sqrt(squared_distance("vector", centroid))
    return assigned.select(
        id_column, label.alias("cluster"), distance.alias("distance")
    )


def clustering_costs(assigned: DataFrame, centres: dict[int, np.ndarray]) -> DataFrame:
    """Summarise ``assign_clusters`` output per ``k``: row count ``n``, descending ``sizes`` and inertia as ``cost``."""
    variance = vector_sum(array(*map(var_pop, _coordinate_columns(centres))))
    cluster_stats = assigned.groupBy("k", "cluster").agg(
        count("*").alias("size"), variance.alias("variance")
    )
    return cluster_stats.groupBy("k").agg(
        F.sum("size").alias("n"),
        sort_array(collect_list("size"), asc=False).alias("sizes"),
        F.sum(col("size") * col("variance")).alias("cost"),
    )
