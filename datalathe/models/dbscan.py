"""Exact DBSCAN over a parameter grid, without materialising all neighbour pairs.

Candidate pairs come from an equi-join on spatial grid cells. In dense data nearly all pairs are neighbours, so the
algorithm relies on four observations:

* A point's few nearest neighbours determine whether it is core and, if not, which clusters it borders.
* Points connected at the strictest setting share a cluster at every setting, so they can be contracted into one
  node. Edges to the nearest neighbours and to a few sampled hubs contract each dense region into such a node.
* The largest node needs no neighbour search, because the other nodes' searches find its edges. A node that the
  hubs connect to it at some radius only needs to search below that radius.
* Only a spanning forest of the edges between two tiles affects connectivity, so that is all a task emits.

Duplicate points are collapsed into one weighted site. A level is an index into the sorted radii: an edge or core
point is valid at its level and at all larger radii. Likewise, ``need`` is an index into the sorted ``min_samples``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    first,
    floor,
    get,
    inline,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from datalathe.functions.columns import constant_array
from datalathe.operators.batches import (
    from_matrix,
    map_batches,
    squared_distances,
    to_matrix,
    iter_batch_distances,
)
from datalathe.operators.components import (
    TASK_EDGES,
    connected_components,
    merge_labels,
)
from datalathe.operators.grid import Grid
from datalathe.operators.joins import FINGERPRINT_COLUMNS, join_lookup, with_fingerprint
from datalathe.operators.neighbours import search_grid
from datalathe.operators.ordering import row_index
from datalathe.operators.splits import bounded_sample
from datalathe.runtime import checkpoint, create_local_df

NOISE = -1
HUBS = 1024
# Floating-point tolerance: a distance within rounding error of the radius counts as inside it.
_INCLUSIVE_RADIUS_FACTOR = 1 + 1e-10


def build_param_grid(
    radii: Sequence[float], min_samples: Sequence[int]
) -> list[tuple[float, int]]:
    """Return the ``(eps, min_samples)`` pairs in the order of the ``setting`` index from ``dbscan_grid``."""
    return list(product(sorted(radii), sorted(min_samples)))


def _find_spanning_edges(
    a: np.ndarray, b: np.ndarray, level: np.ndarray, nodes: np.ndarray, need: int
) -> pa.RecordBatch:
    """Return a spanning forest over ``nodes`` that has the same connectivity as the input edges at every level."""
    labels = np.arange(len(nodes))
    parents = np.arange(len(nodes))
    merge_levels = np.full(len(nodes), -1, dtype=np.int32)
    for current_level in np.flatnonzero(np.bincount(level)):
        labels = merge_labels(
            labels, a[level == current_level], b[level == current_level]
        )
        newly_merged = (labels != np.arange(len(nodes))) & (merge_levels < 0)
        parents[newly_merged], merge_levels[newly_merged] = (
            labels[newly_merged],
            current_level,
        )
    is_merged = merge_levels >= 0
    min_samples_indices = np.full(is_merged.sum(), need, dtype=np.int32)
    return pa.record_batch(
        {
            "need": min_samples_indices,
            "a": nodes[is_merged],
            "b": nodes[parents[is_merged]],
            "level": merge_levels[is_merged],
        }
    )


def _find_tile_edges(
    queries: pa.Table, candidates: pa.Table, squared_radii: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the spanning edges between the nodes of two tiles for each ``min_samples`` value."""
    candidates = candidates.sort_by("node")
    vectors = to_matrix(candidates["vector"])
    candidate_nodes, candidate_offsets = np.unique(
        candidates["node"].to_numpy(), return_index=True
    )
    candidate_core_levels = to_matrix(candidates["core_from"], np.int16)[
        candidate_offsets
    ]
    for batch, distances in iter_batch_distances(queries.sort_by("node"), vectors):
        query_nodes, query_offsets = np.unique(
            batch["node"].to_numpy(), return_index=True
        )
        query_core_levels = to_matrix(batch["core_from"], np.int16)[query_offsets]
        min_distances = np.minimum.reduceat(
            np.minimum.reduceat(distances, candidate_offsets, axis=1),
            query_offsets,
            axis=0,
        )
        i, j = np.nonzero(min_distances <= squared_radii[-1])
        distance_levels = np.searchsorted(squared_radii, min_distances[i, j])
        nodes = np.union1d(query_nodes, candidate_nodes)
        a = np.searchsorted(nodes, query_nodes)[i]
        b = np.searchsorted(nodes, candidate_nodes)[j]
        for min_samples_index in range(query_core_levels.shape[1]):
            level = np.maximum(
                distance_levels,
                np.maximum(
                    query_core_levels[i, min_samples_index],
                    candidate_core_levels[j, min_samples_index],
                ),
            )
            is_valid = level < len(squared_radii)
            yield _find_spanning_edges(
                a[is_valid], b[is_valid], level[is_valid], nodes, min_samples_index
            )


def _prune_edges(links: pa.Table) -> pa.Table:
    nodes, (a, b) = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    return pa.Table.from_batches(
        [
            _find_spanning_edges(
                a, b, links["level"].to_numpy(), nodes, links["need"][0].as_py()
            )
        ]
    )


def _find_nearest_neighbours(
    sites_df: DataFrame,
    grid: Grid,
    squared_radii: np.ndarray,
    min_samples: Sequence[int],
) -> DataFrame:
    """Return each site's nearest neighbours, including itself, with the edge ``level`` and the site's ``core_from``.

    For a site that is core at every setting, any neighbours within the smallest radius are sufficient.
    """
    search_df = sites_df.select(
        struct("site", "weight").alias("neighbor_id"), "vector", "block", "piece"
    )
    neighbours_df = search_grid(
        search_df, grid, min_samples[-1], float(squared_radii[0])
    )
    rank_window = Window.partitionBy("query_id").orderBy("place")
    level = size(
        F.filter(
            constant_array(squared_radii.tolist(), "double"),
            lambda squared_radius: squared_radius < col("distance"),
        )
    )
    ranked_df = neighbours_df.withColumns(
        {"level": level, "seen": F.sum("neighbor_id.weight").over(rank_window)}
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    core_levels = (
        F.min(
            when(col("seen") >= min_count, col("level")).otherwise(len(squared_radii))
        )
        for min_count in min_samples
    )
    return ranked_df.select(
        col("query_id.site").alias("site"),
        col("neighbor_id.site").alias("other"),
        "level",
        array(*(core_level.over(unbounded_window) for core_level in core_levels)).alias(
            "core_from"
        ),
    )


def _build_hub_edges(
    dense_df: DataFrame, hubs: pa.Table, squared_radius: float
) -> DataFrame:
    """Connect each site to the first and last hub within its radius, which also connects those two hubs."""

    def find_first_and_last_hubs(batch: pa.RecordBatch) -> list[pa.Array]:
        within_radius = (
            squared_distances(to_matrix(batch["vector"]), to_matrix(hubs["vector"]))
            <= squared_radius
        )
        hub_ids = hubs["site"].to_numpy()[
            [within_radius.argmax(axis=1), -1 - within_radius[:, ::-1].argmax(axis=1)]
        ]
        return [
            from_matrix(
                np.where(within_radius.any(axis=1), hub_ids, batch["site"].to_numpy()).T
            )
        ]

    site_hubs_df = map_batches(
        dense_df.select("site", "vector"),
        find_first_and_last_hubs,
        "hubs array<bigint>",
        keep=["site"],
    )
    return site_hubs_df.select("site", explode("hubs").alias("other"))


def _merge_core_points(
    sites_df: DataFrame, neighbours_df: DataFrame, squared_radius: float
) -> DataFrame:
    """Add ``core_from``, ``node`` and ``is_hub``.

    Sites share a node if nearest-neighbour or hub edges, which are cheap to find, connect them at every setting.
    """
    core_levels_df = checkpoint(
        sites_df.join(
            neighbours_df.groupBy("site").agg(first("core_from").alias("core_from")),
            "site",
        )
    )
    is_always_core = element_at("core_from", -1) == 0
    dense_df = core_levels_df.filter(is_always_core)
    hubs = bounded_sample(
        dense_df.select("site", "vector"), "site", HUBS, dense_df.count()
    ).toArrow()
    neighbour_edges_df = neighbours_df.filter(
        is_always_core & (col("level") == 0)
    ).join(dense_df.select(col("site").alias("other")), "other")
    edges_df = neighbour_edges_df.select("site", "other").union(
        _build_hub_edges(dense_df, hubs, squared_radius)
    )
    components_df = connected_components(
        edges_df.select(lit(0), "site", "other").toDF("graph", "a", "b")
    )
    joined_df = core_levels_df.join(
        components_df.select(col("node").alias("site"), "component"), "site", "left"
    )
    is_hub = array_contains(
        constant_array(hubs["site"].to_pylist(), "bigint"), col("site")
    ).alias("is_hub")
    node = coalesce("component", "site").alias("node")
    return joined_df.select(
        "site", "vector", "block", "piece", "core_from", node, is_hub
    )


def _find_hub_connection_levels(
    hubs: pa.Table, largest_node: int, squared_radii: np.ndarray
) -> dict[int, int]:
    """Map each node to the lowest level at which hub-to-hub edges alone connect it to the largest node.

    The node needs no neighbour search at or above that level.
    """
    nodes = hubs["node"].to_numpy()
    connection_levels = {}
    if largest_node in nodes:
        vectors = to_matrix(hubs["vector"])
        distances = squared_distances(vectors, vectors) * (nodes[:, None] != nodes)
        labels = np.arange(len(nodes))
        for level, squared_radius in enumerate(squared_radii):
            labels = merge_labels(labels, *np.nonzero(distances <= squared_radius))
            connection_levels = (
                dict.fromkeys(
                    nodes[labels == labels[nodes == largest_node][0]].tolist(), level
                )
                | connection_levels
            )
    return connection_levels


def _build_node_edges(
    cores: DataFrame, grid: Grid, squared_radii: np.ndarray, n_min_samples: int
) -> DataFrame:
    """Return ``(need, a, b, level)`` node edges with the same connectivity as all neighbouring core point pairs."""
    largest_node = cores.groupBy("node").count().agg(max_by("node", "count")).first()[0]
    connection_levels = _find_hub_connection_levels(
        cores.filter("is_hub").toArrow(), largest_node, squared_radii
    )
    search_radii = [
        (node, math.sqrt(squared_radii[level - 1]) if level else -1.0)
        for node, level in connection_levels.items()
    ]
    search_radii_df = broadcast(
        create_local_df(cores.sparkSession, search_radii, "node bigint, reach double")
    )
    search_df = (
        cores.filter(col("node") != lit(largest_node))
        .join(search_radii_df, "node", "left")
        .fillna({"reach": grid.width})
    )
    queries_df = search_df.filter(col("reach") >= 0).select(
        "site", "vector", "core_from", "node", "reach"
    )

    def compare_tiles(
        queries: pa.Table, candidates: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        return _find_tile_edges(queries, candidates, squared_radii)

    schema = "need int, a bigint, b bigint, level int"
    tile_edges_df = grid.visit(
        queries_df.withColumn("own", col("node")), cores, "node", compare_tiles, schema
    )
    # Add the hub edges that the search skips. Hubs are core at every setting, so these apply to every min_samples.
    hub_edges = [
        (min_samples_index, node, largest_node, level)
        for node, level in connection_levels.items()
        for min_samples_index in range(n_min_samples)
    ]
    edges_df = checkpoint(
        tile_edges_df.union(create_local_df(cores.sparkSession, hub_edges, schema))
    )
    shard = pmod(xxhash64("a", "b"), lit(edges_df.count() // TASK_EDGES + 1)).alias(
        "shard"
    )
    deduplicated_df = edges_df.groupBy("need", "a", "b").agg(
        F.min("level").alias("level")
    )
    return (
        deduplicated_df.select("*", shard)
        .groupBy("need", "shard")
        .applyInArrow(_prune_edges, schema)
    )


def _assign_cluster_ids(
    cores: DataFrame, links: DataFrame, n_levels: int, n_min_samples: int
) -> DataFrame:
    """Return each ``node``'s ``cluster`` at every ``setting`` where it is core, numbered by first core site."""

    def explode_settings(df: DataFrame) -> DataFrame:
        first_setting = col("level") * n_min_samples + col("need")
        last_setting = lit(n_levels * n_min_samples - 1)
        return df.withColumn(
            "graph",
            explode(
                when(
                    first_setting <= last_setting,
                    sequence(first_setting, last_setting, lit(n_min_samples)),
                )
            ),
        )

    nodes_df = cores.groupBy("node", "core_from").agg(F.min("site").alias("first"))
    node_settings_df = explode_settings(
        nodes_df.select("node", "first", posexplode("core_from").alias("need", "level"))
    )
    joined_df = node_settings_df.join(
        connected_components(explode_settings(links)), ["graph", "node"], "left"
    )
    members_df = checkpoint(
        joined_df.select(
            "graph", "node", "first", coalesce("component", "node").alias("component")
        )
    )
    first_sites_df = members_df.groupBy("graph", "component").agg(
        F.min("first").alias("first")
    )
    cluster_ids_df = row_index(first_sites_df, ["first"], ["graph"], "cluster").drop(
        "first"
    )
    node_clusters_df = join_lookup(members_df, cluster_ids_df, ["graph", "component"])
    return node_clusters_df.select(
        col("graph").alias("setting"), "node", col("cluster").cast("int")
    )


def _assign_point_labels(
    neighbours_df: DataFrame,
    nodes_df: DataFrame,
    clusters_df: DataFrame,
    n_levels: int,
    n_min_samples: int,
) -> DataFrame:
    """Return each site's ``labels``: its own cluster if core, otherwise the lowest among its core neighbours."""
    setting = col("setting")
    is_self = col("site") == col("other")
    level = floor(setting / n_min_samples)
    candidates_df = (
        neighbours_df.join(nodes_df.select(col("site").alias("other"), "node"), "other")
        .withColumn(
            "setting", explode(sequence(lit(0), lit(n_levels * n_min_samples - 1)))
        )
        .withColumn("is_core", get("core_from", setting % n_min_samples) <= level)
        .filter(is_self | (~col("is_core") & (col("level") <= level)))
        .select("site", "setting", "is_core", "node")
    )
    candidate_clusters_df = join_lookup(
        candidates_df, clusters_df, ["setting", "node"]
    ).repartition("site")
    assignments_df = candidate_clusters_df.groupBy("site", "setting", "is_core").agg(
        F.min("cluster").alias("cluster")
    )
    point_type = (
        when(col("is_core"), "core")
        .when(col("cluster").isNotNull(), "border")
        .otherwise("noise")
    )
    label = struct(
        "setting",
        coalesce("cluster", lit(NOISE)).alias("cluster"),
        point_type.alias("point_type"),
    )
    return assignments_df.groupBy("site").agg(collect_list(label).alias("labels"))


def dbscan_grid(
    points_df: DataFrame,
    id_column: str,
    radii: Sequence[float],
    min_samples: Sequence[int],
) -> DataFrame:
    """Cluster the ``vector`` column at every setting, adding ``setting``, ``cluster`` and ``point_type`` to each point.

    A point's neighbours are all points within the radius, including itself. Clusters are numbered from 0 by the id
    of their first core point, a border point joins the lowest-numbered adjacent cluster, and noise is labelled -1.
    """
    squared_radii = np.square(sorted(radii)) * _INCLUSIVE_RADIUS_FACTOR
    sorted_min_samples = sorted(min_samples)
    fingerprinted_df = with_fingerprint(points_df, "vector")
    deduplicated_df = fingerprinted_df.groupBy(*FINGERPRINT_COLUMNS).agg(
        first("vector").alias("vector"),
        F.min(id_column).alias("first"),
        count("*").alias("weight"),
    )
    sites_df = row_index(deduplicated_df, ["first"], name="site").drop("first")
    grid = Grid.over(sites_df, math.sqrt(squared_radii[-1]))
    if grid is None:
        return points_df.withColumns(
            {"setting": lit(0), "cluster": lit(NOISE), "point_type": lit("noise")}
        )

    sites_df = grid.place(sites_df, "site")
    neighbours_df = checkpoint(
        _find_nearest_neighbours(sites_df, grid, squared_radii, sorted_min_samples)
    )
    nodes_df = checkpoint(_merge_core_points(sites_df, neighbours_df, squared_radii[0]))
    cores_df = nodes_df.filter(get("core_from", 0) < len(squared_radii))
    clusters_df = _assign_cluster_ids(
        cores_df,
        _build_node_edges(cores_df, grid, squared_radii, len(sorted_min_samples)),
        len(squared_radii),
        len(sorted_min_samples),
    )
    labels_df = _assign_point_labels(
        neighbours_df,
        nodes_df,
        clusters_df,
        len(squared_radii),
        len(sorted_min_samples),
    ).join(sites_df, "site")
    labelled_df = join_lookup(
        fingerprinted_df,
        labels_df.select(*FINGERPRINT_COLUMNS, "labels"),
        FINGERPRINT_COLUMNS,
    )
    return labelled_df.select(*points_df.columns, inline("labels"))


def dbscan(
    points_df: DataFrame, id_column: str, eps: float, min_samples: int
) -> DataFrame:
    """Run ``dbscan_grid`` for a single ``(eps, min_samples)`` setting."""
    return dbscan_grid(points_df, id_column, [eps], [min_samples]).drop("setting")
