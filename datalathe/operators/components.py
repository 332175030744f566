"""Connected components of graphs given as edge tables."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from datalathe.operators.batches import coalesce_batches
from datalathe.operators.joins import LookupTable, join_lookup
from datalathe.runtime import checkpoint, get_parallelism, new_scratch_path

TASK_EDGES = 500_000


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components connected by edges ``(a, b)``, labelling each node with its component's smallest node."""
    labels = labels.copy()
    while (unmerged := labels[a] != labels[b]).any():
        a, b = labels[a[unmerged]], labels[b[unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def _propose_parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each node's candidate parent: the lowest-ranked node reachable within the current chunk of edges."""
    for edges in coalesce_batches(batches, TASK_EDGES):
        graph_ids, a, b, rank_a, rank_b = (
            column.to_numpy() for column in edges.columns
        )
        for graph_id in np.unique(graph_ids):
            mask = graph_ids == graph_id
            ranks, first_idx, endpoints = np.unique(
                [rank_a[mask], rank_b[mask]], return_index=True, return_inverse=True
            )
            nodes = np.concatenate([a[mask], b[mask]])[first_idx]
            roots = merge_labels(np.arange(len(ranks)), *endpoints)
            candidates = {
                "graph": np.full(len(nodes), graph_id),
                "node": nodes,
                "host": nodes[roots],
                "rank": ranks[roots],
            }
            yield pa.record_batch(candidates)


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return checkpoint(
        edges.select(
            "graph", least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Write the edges to Parquet and read them back, so that the optimiser uses their actual size.

    A checkpoint retains the plan's size estimate, which joins multiply. The number of digits in that estimate would
    triple with every contraction, until query planning took far longer than execution.
    """
    path = new_scratch_path(edges.sparkSession, "edges")
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)


def _contract_graph(edges: DataFrame, n_edges: int, seed: int) -> DataFrame:
    # xxhash64 of a single long is a bijection, so node ranks never collide.
    ranked = edges.withColumns(
        {f"rank_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")}
    )
    n_tasks = max(get_parallelism(edges), math.ceil(n_edges / TASK_EDGES))
    candidates = ranked.coalesce(n_tasks).mapInArrow(
        _propose_parents, "graph int, node bigint, host bigint, rank bigint"
    )
    parents = LookupTable(
        candidates.groupBy("graph", "node").agg(min_by("host", "rank").alias("host")),
        ["graph", "node"],
    )
    for endpoint in ("a", "b"):
        edges = (
            parents.attach(edges.withColumnRenamed(endpoint, "node"))
            .drop("node")
            .withColumnRenamed("host", endpoint)
        )
    remaining = _distinct_edges(edges.filter(col("a") != col("b")))
    if not (n_remaining := remaining.count()):
        return parents.table.withColumnRenamed("host", "component")
    parent_labels = _contract_graph(
        _materialize_edges(remaining), n_remaining, seed + 1
    ).withColumnRenamed("node", "host")
    labelled = join_lookup(parents.table, parent_labels, ["graph", "host"], rescan=True)
    return labelled.select(
        "graph", "node", coalesce("component", "host").alias("component")
    )


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return ``(graph, node, component)`` labels for the nodes of ``(graph int, a bigint, b bigint)`` edges.

    A component's ID is the ID of one of its nodes. The graph is contracted until no edges remain: every
    node merges into the node with the lowest hash in its neighbourhood, which preserves connectivity and removes a
    constant fraction of the nodes (Boegeholz, Brand and Todor, 2020). Each task first contracts its local
    edges, which reduces the number of iterations. Long chains need no extra iterations.
    """
    edges = _distinct_edges(edges)
    return _contract_graph(edges, edges.count(), seed)
