"""Model selection for clusterings of the ``vector`` column, plus cluster profiling and segment naming."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    col,
    count,
    count_if,
    desc,
    when,
    xxhash64,
)

from datalathe.functions.numeric import round_half_even
from datalathe.models.dbscan import NOISE, dbscan_grid, build_param_grid
from datalathe.models.kmeans import assign_clusters, clustering_costs, fit_kmeans
from datalathe.models.silhouette import silhouette
from datalathe.operators.ordering import row_index
from datalathe.runtime import checkpoint, create_local_df


def choose_k(
    points: DataFrame,
    id_column: str,
    ks: Sequence[int],
    restarts: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Fit k-means for each k below the number of distinct points and select the k with the highest silhouette.

    Returns ``k``, ``n``, ``sizes``, ``cost``, ``silhouette`` and ``chosen``; ties go to the smallest k.
    """
    spark = points.sparkSession
    n_distinct = points.select("vector").distinct().limit(max(ks) + 1).count()
    centres = fit_kmeans(points, [k for k in ks if k < n_distinct], restarts, seed)
    assigned = checkpoint(
        assign_clusters(points.select(col(id_column).alias("id"), "vector"), centres)
    )
    scores = dict(
        silhouette(assigned.withColumnRenamed("k", "run"), seed=seed)
        .drop("n")
        .dropna()
        .collect()
    )
    best_k = max(sorted(scores), key=scores.get, default=None)
    rows = [
        (*row, scores.get(row.k), row.k == best_k)
        for row in sorted(clustering_costs(assigned, centres).collect())
    ]
    schema = "k int, n bigint, sizes array<bigint>, cost double, silhouette double, chosen boolean"
    return create_local_df(spark, rows, schema)


class DbscanSearchResult(NamedTuple):
    """A ``report`` with one row per setting, the ``chosen`` setting if any, and its per-point ``labels``."""

    report: DataFrame
    chosen: tuple[float, int] | None
    labels: DataFrame | None


def dbscan_search(
    points: DataFrame,
    id_column: str,
    radii: Sequence[float],
    min_samples: Sequence[int],
) -> DbscanSearchResult:
    """Grid search DBSCAN and select the setting with the highest silhouette over non-noise points.

    A setting is scored only if it yields at least two clusters and more clustered points than clusters. Ties are
    broken by fewer noise points, then smaller radius, then smaller ``min_samples``.
    """
    spark = points.sparkSession
    settings = build_param_grid(radii, min_samples)
    points = points.select(id_column, "vector")
    labelled = checkpoint(
        dbscan_grid(points, id_column, radii, min_samples).drop("vector")
    )
    is_noise = col("cluster") == NOISE
    hash_expr = bit_xor(xxhash64(id_column, "cluster"))
    stats = labelled.groupBy("setting").agg(
        F.max("cluster") + 1, *map(count_if, (is_noise, ~is_noise)), hash_expr
    )
    counts = dict.fromkeys(range(len(settings)), (0, 0))
    first_by_hash = {}
    canonical_ids = {}
    for setting, n_clusters, n_noise, n_clustered, labels_hash in sorted(
        stats.collect()
    ):
        counts[setting] = n_clusters, n_noise
        if 2 <= n_clusters < n_clustered:
            canonical_ids[setting] = first_by_hash.setdefault(labels_hash, setting)

    # Adjacent settings often produce identical clusterings, so deduplicate them before scoring.
    members = labelled.filter(
        col("setting").isin(*first_by_hash.values()) & ~is_noise
    ).join(points, id_column)
    members = members.select("setting", id_column, "cluster", "vector").toDF(
        "run", "id", "cluster", "vector"
    )
    canonical_scores = (
        dict(silhouette(members).drop("n").collect()) if canonical_ids else {}
    )
    scores = {
        setting: canonical_scores[canonical_id]
        for setting, canonical_id in canonical_ids.items()
    }
    best_id = min(
        scores,
        key=lambda setting: (-scores[setting], counts[setting][1], setting),
        default=None,
    )
    rows = [
        (*setting, *counts[i], scores.get(i), i == best_id)
        for i, setting in enumerate(settings)
    ]
    schema = "eps double, min_samples int, clusters bigint, noise_points bigint, silhouette double, chosen boolean"
    report = create_local_df(spark, rows, schema)
    if best_id is None:
        return DbscanSearchResult(report, None, None)
    return DbscanSearchResult(
        report,
        settings[best_id],
        labelled.filter(col("setting") == best_id).drop("setting"),
    )


def cluster_profile(
    members: DataFrame, cluster_column: str, columns: Sequence[str], score_column: str
) -> DataFrame:
    """Return each cluster's size ``n``, means of ``columns`` rounded to two decimals, and unrounded ``mean_score``."""
    means = [round_half_even(avg(name), 2).alias(name) for name in columns]
    return members.groupBy(cluster_column).agg(
        count("*").alias("n"), *means, avg(score_column).alias("mean_score")
    )


class Segment(NamedTuple):
    """A cluster's display name and recommended action."""

    segment_name: str
    recommended_action: str


class SegmentNames(NamedTuple):
    """Segments by cluster rank. ``second_of_two`` replaces ``last`` when there are only two clusters."""

    first: Segment
    middle: Segment
    last: Segment
    second_of_two: Segment


def name_segments(
    profile: DataFrame, cluster_column: str, names: SegmentNames
) -> DataFrame:
    """Add ``place`` (rank by descending ``mean_score``) and the matching ``segment_name`` and ``recommended_action``."""
    ranked = row_index(
        profile, [desc("mean_score"), cluster_column], name="_rank", size="_clusters"
    )
    rank = (col("_rank") + 1).cast("int")
    n_clusters = col("_clusters")
    segment_columns = {
        field: when(rank == 1, first)
        .when(n_clusters == 2, second)
        .when(rank == n_clusters, last)
        .otherwise(middle)
        for field, first, middle, last, second in zip(
            Segment._fields, *names, strict=True
        )
    }
    return ranked.withColumns({"place": rank, **segment_columns}).drop(
        "_rank", "_clusters"
    )
