"""Approximate k-nearest-neighbour graph construction with join-based NN-Descent (after Dong et al., 2011).

A neighbour's neighbours are likely to be neighbours too. The graph is initialised from groups of vectors with similar
random-hyperplane hashes. In each iteration, a vector is compared with the vectors adjacent to its nearest unvisited
neighbours. Each vector defines one candidate group of bounded size, so the cost of an iteration is linear in the table
size. Iteration stops when the recall, measured by brute force on a sample, reaches the target.

Each iteration shuffles every vector once per edge, and larger tables need more iterations. Above ``MAX_REFINED_NODES``
the edges therefore come from a cell index, which shuffles a vector once per block of cells and reaches the same recall.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    first,
    floor,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from datalathe.operators.batches import (
    from_matrix,
    split_batches,
    map_batches,
    sum_over_batches,
    to_matrix,
)
from datalathe.operators.joins import (
    FINGERPRINT_COLUMNS,
    LookupTable,
    join_lookup,
    with_fingerprint,
)
from datalathe.operators.neighbours import knn_self_join, scan_nearest
from datalathe.operators.ordering import row_index, top_k
from datalathe.operators.splits import bounded_sample
from datalathe.runtime import checkpoint, get_shuffle_partitions

# Edges kept per node. Doubled when recall improves by less than MIN_GAIN; above MAX_DEGREE, exact search is used.
DEGREE, MAX_DEGREE, MIN_GAIN = 32, 256, 0.005
NEW_EDGES_PER_ITERATION = 8
START_ORDERS, START_GROUP, HYPERPLANES = 4, 32, 60
RECALL_SAMPLE_SIZE = 512
MAX_REFINED_NODES = 16_384


class NeighbourGraph(NamedTuple):
    """``(node, other, distance)`` edges, their measured recall, and the number of pairs compared to find them.

    ``pairs_compared`` excludes the recall sample, and is ``None`` if the edges come from a cell index search.
    """

    links: DataFrame
    recall: float
    pairs_compared: int | None


def _initial_candidate_groups(nodes: DataFrame, seed: int) -> DataFrame:
    """Sort the nodes by each of several mean-centred random-hyperplane hashes, and split into fixed-size groups."""
    n, total = sum_over_batches(
        nodes,
        lambda batch: [np.array(len(batch)), to_matrix(batch["vector"]).sum(axis=0)],
    )
    normals = np.random.default_rng(seed).normal(
        size=(START_ORDERS, len(total), HYPERPLANES)
    )

    def hash_vectors(batch: pa.RecordBatch) -> list[pa.Array]:
        sign_bits = (to_matrix(batch["vector"]) - total / n) @ normals > 0
        return [from_matrix((sign_bits @ 2 ** np.arange(HYPERPLANES)).T)]

    codes = map_batches(
        nodes, hash_vectors, "codes array<bigint>", keep=["node"]
    ).select("node", posexplode("codes"))
    indexed = row_index(checkpoint(codes), ["pos", "col", "node"])
    return indexed.select(
        floor(col("row_index") / START_GROUP).alias("host"),
        "node",
        lit(True).alias("is_new"),
    )


def _explode_edges(graph: DataFrame, n_new: int = 0) -> DataFrame:
    """Return one row per edge, flagging each node's ``n_new`` nearest unvisited edges as ``is_new``."""
    unvisited = array_compact(
        transform("visited", lambda visited, i: when(visited == 0, i))
    )
    last_new_pos = array_max(F.slice(unvisited, 1, n_new)).alias("last")
    edges = graph.select(
        "node", last_new_pos, arrays_zip("other", "distance", "visited").alias("links")
    )
    is_new = ((col("pos") <= col("last")) & (col("col.visited") == 0)).eqNullSafe(True)
    return edges.select("node", "last", posexplode("links")).select(
        "node", "col.*", is_new.alias("is_new")
    )


def _next_candidate_groups(edges: DataFrame, degree: int) -> DataFrame:
    """Group each node's neighbours with its nearest reverse neighbours: up to ``degree`` new and ``degree`` others."""
    reverse_edges = top_k(
        edges, ["distance", "node"], degree, ["other", "is_new"]
    ).select("other", "node", "is_new")
    return reverse_edges.union(edges.select("node", "other", lit(False))).toDF(
        "host", "node", "is_new"
    )


def _compare_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each group's new members with all its other members, and yield candidate edges.

    An edge is yielded only if it is no longer than the distance to its source node's current farthest neighbour.
    """
    for batch in split_batches(batches, 256):
        members, edges = batch["guests"].flatten(), []
        nodes, max_distance, is_new = (
            members.field(name).to_numpy(False) for name in ("node", "reach", "is_new")
        )
        vectors = to_matrix(members.field("vector"))
        for group_idx in np.split(
            np.arange(len(members)),
            batch["guests"].value_lengths().to_numpy().cumsum()[:-1],
        ):
            a, b = group_idx[
                np.argwhere(np.triu(is_new[group_idx] | is_new[group_idx, None], 1)).T
            ]
            distances = np.square(vectors[a] - vectors[b]).sum(axis=1)
            for src, dst in ((a, b), (b, a)):
                improves = distances <= max_distance[src]
                edges.append(
                    (nodes[src[improves]], nodes[dst[improves]], distances[improves])
                )
        yield pa.record_batch(
            list(map(np.concatenate, zip(*edges, strict=True))),
            ["node", "other", "distance"],
        )


def _refine(
    graph: LookupTable, edges: DataFrame, candidate_groups: DataFrame, degree: int
) -> tuple[LookupTable, int]:
    """Run one iteration, keeping each node's ``degree`` nearest edges. Return the graph and the comparison count."""
    members = checkpoint(
        candidate_groups.groupBy("host", "node").agg(F.max("is_new").alias("is_new"))
    )
    n_new = count_if("is_new")
    pair_counts = members.groupBy("host").agg(
        (n_new * F.count("*") - n_new * (n_new + 1) / 2).cast("long").alias("pairs")
    )

    max_distance = coalesce(get("distance", degree - 1), lit(math.inf)).alias("reach")
    member = struct("node", max_distance, "is_new", "vector").alias("guest")
    enriched = graph.attach(members, rescan=True).select("host", member)
    groups = (
        enriched.repartition(get_shuffle_partitions(enriched), "host")
        .groupBy("host")
        .agg(collect_list("guest"))
    )
    new_edges = groups.toDF("host", "guests").mapInArrow(
        _compare_candidates, "node bigint, other bigint, distance double"
    )

    existing_edges = edges.select(
        "node", "other", "distance", greatest("visited", col("is_new").cast("int"))
    )
    candidates = (
        new_edges.withColumn("visited", lit(0))
        .union(existing_edges)
        .groupBy("node", "other")
    )
    merged = candidates.agg(
        F.min("distance").alias("distance"), F.max("visited").alias("visited")
    )
    fields = "distance", "other", "visited"
    nearest = top_k(merged, fields[:2], degree, ["node"]).groupBy("node")
    edge_lists = nearest.agg(sort_array(collect_list(struct(*fields))).alias("links"))
    adjacency = edge_lists.select(
        "node", *(col(f"links.{name}").alias(name) for name in fields)
    )
    refined = LookupTable(
        graph.table.select("node", "vector").join(adjacency, "node", "left"), ["node"]
    )
    return refined, pair_counts.agg(F.sum("pairs")).first()[0] or 0


def _make_recall_estimator(
    nodes: DataFrame, n: int, k: int, seed: int
) -> Callable[[DataFrame], tuple[float, float]]:
    """Build a function that returns a graph's recall on a fixed node sample and its margin (two standard errors)."""
    sample = bounded_sample(
        nodes.toDF("query_id", "vector"), "query_id", RECALL_SAMPLE_SIZE, n, seed
    )
    nearest = scan_nearest(sample, nodes.toDF("neighbor_id", "vector"), k + 1).groupBy(
        col("query_id").alias("node")
    )
    ground_truth = broadcast(
        checkpoint(nearest.agg(F.max("distance").alias("farthest")))
    )
    n_hits = size(
        F.filter(
            F.slice("distance", 1, k),
            lambda distance: distance <= col("farthest") * (1 + 1e-12),
        )
    )

    def estimate_recall(graph: DataFrame) -> tuple[float, float]:
        counts = graph.join(ground_truth, "node").select(n_hits).collect()
        recalls = np.array([count or 0 for (count,) in counts]) / min(k, n - 1)
        return recalls.mean(), 2 * recalls.std() * math.sqrt(1 / len(recalls) - 1 / n)

    return estimate_recall


def _build_graph_from_cells(
    nodes: DataFrame, k: int, recall: float, estimate_recall: Callable
) -> NeighbourGraph:
    """Probe progressively more cells until the measured recall reaches the target, falling back to exact search."""
    for search_recall in (1 - (1 - recall) / 2, 1 - (1 - recall) / 8, None):
        hits = knn_self_join(nodes, "node", "vector", k, search_recall)
        edges = checkpoint(
            hits.select("node", col("neighbor_id").alias("other"), "distance")
        )
        estimate, margin = estimate_recall(
            edges.groupBy("node").agg(collect_list("distance").alias("distance"))
        )
        if estimate - margin >= recall:
            break
    return NeighbourGraph(edges, float(estimate), None)


def build_neighbour_graph(
    nodes: DataFrame, k: int, recall: float, seed: int = 42
) -> NeighbourGraph:
    """Build an approximate ``k``-nearest-neighbour graph from stored or checkpointed ``(node bigint, vector)`` rows.

    An edge counts towards recall if it is no longer than the distance to its node's true k-th nearest neighbour.
    The result is deterministic for the same rows and seed.
    """
    n = nodes.count()
    degree = max(DEGREE, 2 * k)
    estimate = -math.inf
    n_compared = 0
    if n > MAX_REFINED_NODES:
        # Use a different seed so that the recall sample is independent of the one used to tune the number of cells.
        return _build_graph_from_cells(
            nodes, k, recall, _make_recall_estimator(nodes, n, k, seed + 1)
        )
    types = {"distance": "double", "other": "bigint", "visited": "int"}
    graph = LookupTable(
        nodes.withColumns(
            {name: array().cast(f"array<{dtype}>") for name, dtype in types.items()}
        ),
        ["node"],
    )
    edges = _explode_edges(graph.table)
    if n < 2:
        return NeighbourGraph(edges.select("node", "other", "distance"), 1.0, 0)

    estimate_recall = _make_recall_estimator(nodes, n, k, seed)
    candidate_groups = _initial_candidate_groups(nodes, seed)
    while degree <= MAX_DEGREE:
        graph, n_pairs = _refine(graph, edges, candidate_groups, degree)
        prev_estimate, (estimate, margin), n_compared = (
            estimate,
            estimate_recall(graph.table),
            n_compared + n_pairs,
        )
        if estimate - margin >= recall:
            nearest_k = inline(F.slice(arrays_zip("other", "distance"), 1, k))
            return NeighbourGraph(
                graph.table.select("node", nearest_k), float(estimate), n_compared
            )
        degree *= 2 if estimate - prev_estimate < MIN_GAIN else 1
        edges = _explode_edges(graph.table, max(1, degree // NEW_EDGES_PER_ITERATION))
        candidate_groups = _next_candidate_groups(edges, degree)
    exact = knn_self_join(nodes, "node", "vector", k).select(
        "node", col("neighbor_id").alias("other"), "distance"
    )
    return NeighbourGraph(exact, 1.0, None)


def approximate_neighbours(
    vectors: DataFrame,
    id_col: str,
    vector_col: str,
    k: int,
    recall: float,
    seed: int = 42,
) -> DataFrame:
    """Return each row's ``k`` approximate nearest neighbours as ``place``, ``neighbor_id`` and squared ``distance``.

    ``id_col`` must hold unique integers. Identical vectors are deduplicated into a single graph node, and rank as
    each other's nearest neighbours.
    """
    rows = with_fingerprint(
        vectors.select(col(id_col).cast("long"), vector_col).toDF("id", "vector"),
        "vector",
    )
    # Among identical vectors, only the k + 1 smallest IDs can be returned as neighbours.
    groups = top_k(rows, ["id"], k + 1, FINGERPRINT_COLUMNS).groupBy(
        *FINGERPRINT_COLUMNS
    )
    aggs = (
        F.min("id").alias("node"),
        first("vector").alias("vector"),
        collect_list("id").alias("ids"),
    )
    nodes = checkpoint(groups.agg(*aggs))
    edges = build_neighbour_graph(nodes.select("node", "vector"), k, recall, seed).links

    edges_with_ids = join_lookup(
        edges, nodes.select(col("node").alias("other"), "ids"), ["other"]
    )
    candidates = edges_with_ids.select("node", "distance", "ids").union(
        nodes.select("node", lit(0.0), "ids")
    )
    hits = candidates.withColumn("neighbor_id", explode("ids")).groupBy("node")
    hit_lists = hits.agg(
        sort_array(collect_list(struct("distance", "neighbor_id"))).alias("hits")
    )
    joined = join_lookup(
        rows.drop("vector"),
        nodes.join(hit_lists, "node").select(*FINGERPRINT_COLUMNS, "hits"),
        FINGERPRINT_COLUMNS,
    )
    nearest_k = F.slice(
        F.filter("hits", lambda hit: hit["neighbor_id"] != col("id")), 1, k
    )
    return joined.select("id", posexplode(nearest_k)).select(
        col("id").alias(id_col),
        (col("pos") + 1).alias("place"),
        "col.neighbor_id",
        "col.distance",
    )
