"""Find connected components of similar nodes within groups without materializing all pairs.

Nodes are compared in tiles of bounded load, and each tile emits only the edges of a spanning forest. A group
too large for one tile is split into blocks, and each block is compared with the next in a ring. This pass
takes linear work and connects most of a group of duplicates. A second pass compares the nodes outside the
group's largest component with every block, so no connection is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from datalathe.operators.batches import split_batches
from datalathe.operators.components import connected_components
from datalathe.operators.joins import join_lookup
from datalathe.runtime import checkpoint

# Takes row payloads and returns a function that filters candidate row indices to those similar to a query row.
Matcher = Callable[[pa.StructArray], Callable[[int, np.ndarray], np.ndarray]]

_TILE_BATCH_SIZE = 256
_MAX_FULLY_CONNECTED_RING_SIZE = 3


def find_spanning_edges(
    rows: np.ndarray,
    component_ids: np.ndarray,
    find_similar: Callable[[int, np.ndarray], np.ndarray],
) -> Iterator[tuple[int, int]]:
    """Traverse the similarity graph of ``rows`` and yield spanning edges between their components.

    Rows already known to be connected are never compared.
    """
    unvisited = rows[component_ids[rows].argsort()]
    while len(unvisited) > 1:
        root = component_ids[unvisited[0]]
        reached = component_ids[unvisited] == root
        frontier = unvisited[reached].tolist()
        unvisited = unvisited[~reached]
        while frontier and len(unvisited):
            if len(
                matched_ids := component_ids[find_similar(frontier.pop(), unvisited)]
            ):
                reached = (component_ids[unvisited, None] == matched_ids).any(axis=1)
                frontier.extend(unvisited[reached])
                unvisited = unvisited[~reached]
                yield from ((root, matched_id) for matched_id in matched_ids)


def _find_tile_edges(
    tile_assignments: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Find edges between components within each tile, given rows of ``(group, node, class, tiles)``."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _TILE_BATCH_SIZE):
            members, offsets = (
                batch["members"].flatten(),
                batch["members"].offsets.to_numpy(),
            )
            component_ids, find_similar = members.field("class").to_numpy(), matcher(
                members
            )
            tiles = (np.arange(*span) for span in pairwise(offsets - offsets[0]))
            if edges := {
                edge
                for rows in tiles
                for edge in find_spanning_edges(rows, component_ids, find_similar)
            }:
                yield pa.record_batch(list(np.array(list(edges)).T), names=["a", "b"])

    member = struct("class", *payloads.drop("node").columns)
    exploded = tile_assignments.join(payloads, "node").withColumn(
        "tile", explode("tiles")
    )
    tiles = exploded.groupBy("group", "tile").agg(collect_list(member).alias("members"))
    return tiles.select("members").mapInArrow(find_edges, "a bigint, b bigint")


def _assign_components(edges: DataFrame) -> DataFrame:
    components = connected_components(edges.toDF("a", "b").withColumn("graph", lit(0)))
    return components.select("node", col("component").alias("class"))


def _hash_bucket(bucket_count_column: str) -> Column:
    return pmod(xxhash64("group", "node"), bucket_count_column)


def _build_cross_block_tiles(large_groups: DataFrame) -> DataFrame:
    """Assign tiles so that each node outside its group's largest component is compared with the whole group."""
    component_loads = large_groups.groupBy("group", "class").agg(
        F.sum("load").alias("load")
    )
    group_stats = component_loads.groupBy("group").agg(
        max_by("class", struct("load", "class")).alias("largest"),
        ceil(F.sum("load") - F.max("load")).alias("pieces"),
    )
    rows = join_lookup(
        large_groups,
        group_stats.filter(col("pieces") > 0),
        ["group"],
        "inner",
        rescan=True,
    )
    n_blocks = col("blocks")
    n_probe_blocks = col("pieces")
    member_tiles = transform(
        sequence(lit(0), n_probe_blocks - 1),
        lambda i: i * n_blocks + _hash_bucket("blocks"),
    )
    probe_tiles = sequence(
        _hash_bucket("pieces") * n_blocks, (_hash_bucket("pieces") + 1) * n_blocks - 1
    )
    tiles = when(col("class") == col("largest"), member_tiles).otherwise(
        array_union(member_tiles, probe_tiles)
    )
    return rows.select("group", "node", "class", tiles.alias("tiles"))


def connect_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    find_isolated_nodes: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return ``(node, class)`` for nodes that ``matcher`` connects, directly or transitively, within their groups.

    ``members`` has columns ``(group, node, load)``, where a total load of 1 fills one block. ``payloads`` has
    ``node`` and the columns the matcher needs. The optional ``find_isolated_nodes`` takes a set of nodes and
    returns those that cannot match any other node in the set; these skip the cross-block pass.
    """
    group_sizes = members.groupBy("group").agg(
        count("*").alias("size"), ceil(F.sum("load")).alias("blocks")
    )
    sized_members = checkpoint(
        join_lookup(
            members,
            group_sizes.filter(col("size") > 1).drop("size"),
            ["group"],
            "inner",
            rescan=True,
        )
    )
    ring_tiles = array(
        _hash_bucket("blocks"), (_hash_bucket("blocks") + 1) % col("blocks")
    )
    tiles = when(col("blocks") > 2, ring_tiles).otherwise(array(lit(0))).alias("tiles")
    tile_assignments = sized_members.select(
        "group", "node", col("node").alias("class"), tiles
    )
    components = _assign_components(
        _find_tile_edges(tile_assignments, payloads, matcher)
    )

    large_groups = sized_members.filter(col("blocks") > _MAX_FULLY_CONNECTED_RING_SIZE)
    if large_groups.count() == 0:
        return components
    if find_isolated_nodes:
        large_groups = large_groups.join(
            find_isolated_nodes(large_groups.select("node")), "node", "left_anti"
        )
    large_groups = checkpoint(
        large_groups.join(components, "node", "left").withColumn(
            "class", coalesce("class", "node")
        )
    )
    return _assign_components(
        components.union(
            _find_tile_edges(_build_cross_block_tiles(large_groups), payloads, matcher)
        )
    )
