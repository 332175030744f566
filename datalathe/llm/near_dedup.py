"""Near-duplicate detection using ProbMinHash signatures, LSH banding and exact verification on the full text.

Documents with identical shingles are collapsed into one node. Nodes that share a band and match on enough
registers form candidate clusters, which are then verified with the exact similarity. Only candidate texts
are shuffled, and they are shuffled by cluster rather than once per band or pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from datalathe.functions.columns import as_column
from datalathe.llm.linking import connect_within_groups
from datalathe.llm.probminhash import (
    probability_jaccard,
    build_shingle_bags,
    similarity_upper_bounds,
    compute_signature,
)
from datalathe.llm.tables import row_key, unique_column_name
from datalathe.operators.batches import from_matrix, split_batches
from datalathe.operators.joins import join_lookup
from datalathe.runtime import checkpoint

BLOCK_ROWS = 1024
BLOCK_BYTES = 4 * 2**20

_ESTIMATE_MARGIN_SIGMAS = 4.5
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if the probability Jaccard similarity of their ``shingle_words``-grams is at least
    ``threshold``. With the default ``bands`` and ``band_rows`` (registers per band), banding misses about
    1 in 17,000 pairs at similarity 0.8, and 1 in 4 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6

    @property
    def registers(self) -> int:
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching registers, chosen so that a pair at the threshold almost always passes."""
        stddev = math.sqrt(self.registers * self.threshold * (1 - self.threshold))
        return math.floor(
            self.registers * self.threshold - _ESTIMATE_MARGIN_SIGMAS * stddev
        )


def _compute_signatures(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, ``bytes``, ``fingerprint``, ``signature`` and ``brief``.

    ``brief`` is a compact signature with one byte per register.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            bags = build_shingle_bags(batch["text"], rule.shingle_words)
            fingerprints, signatures = zip(
                *(
                    (bag.fingerprint(), compute_signature(bag, rule.registers))
                    for bag in bags
                ),
                strict=True,
            )
            compact_signatures = [
                signature.astype(np.uint8).tobytes() for signature in signatures
            ]
            columns = {
                "fingerprint": fingerprints,
                "signature": from_matrix(np.stack(signatures).view(np.int32)),
                "brief": compact_signatures,
            }
            yield pa.record_batch(
                {"key": batch["key"], "bytes": batch["bytes"], **columns}
            )

    sized_texts = texts.withColumn("bytes", octet_length("text"))
    signature_fields = StructType.fromDDL(
        "bytes int, fingerprint binary, signature array<int>, brief binary"
    )
    return sized_texts.mapInArrow(
        sketch_batches, StructType([texts.schema["key"], *signature_fields])
    )


def _sketch_matcher(
    rule: SimilarityConfig, rows: pa.StructArray
) -> Callable[[int, np.ndarray], np.ndarray]:
    signatures = np.frombuffer(
        b"".join(rows.field("brief").to_pylist()), np.uint8
    ).reshape(len(rows), -1)
    min_matches = rule.least_agreement
    return lambda query, candidates: candidates[
        (signatures[candidates] == signatures[query]).sum(axis=1, dtype=np.uint16)
        >= min_matches
    ]


def _text_matcher(
    rule: SimilarityConfig, rows: pa.StructArray
) -> Callable[[int, np.ndarray], np.ndarray]:
    prefilter = _sketch_matcher(rule, rows)
    bags = list(build_shingle_bags(rows.field("text"), rule.shingle_words))
    min_similarity = rule.threshold - _FLOAT_TOLERANCE

    def find_similar(query: int, candidates: np.ndarray) -> np.ndarray:
        candidates = prefilter(query, candidates)
        if len(candidates) > 1:
            candidates = candidates[
                similarity_upper_bounds(bags[query], [bags[i] for i in candidates])
                >= min_similarity
            ]
        return candidates[
            [
                probability_jaccard(bags[query], bags[i]) >= min_similarity
                for i in candidates
            ]
        ]

    return find_similar


def _find_candidate_clusters(nodes: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return ``(node, class)`` for nodes that share a band with another node and match it on enough registers."""

    def find_isolated_nodes(candidates: DataFrame) -> DataFrame:
        # Texts that share only boilerplate create hot buckets, but have too many unique registers to match.
        registers = nodes.join(candidates, "node", "left_semi").select(
            "node", posexplode("signature")
        )
        value_counts = registers.groupBy("pos", "col").agg(
            F.min("node").alias("node"), count("*").alias("holders")
        )
        unique_counts = value_counts.filter(col("holders") == 1).groupBy("node").count()
        return unique_counts.filter(
            col("count") > rule.registers - rule.least_agreement
        ).select("node")

    band = explode(sequence(lit(0), lit(rule.bands - 1)))
    bucket = xxhash64(
        "band", F.slice("signature", col("band") * rule.band_rows + 1, rule.band_rows)
    )
    members = nodes.withColumn("band", band).select(
        bucket.alias("group"), "node", lit(1 / BLOCK_ROWS).alias("load")
    )
    return connect_within_groups(
        members,
        nodes.select("node", "brief"),
        partial(_sketch_matcher, rule),
        find_isolated_nodes,
    )


def _verify_clusters(
    texts: DataFrame, nodes: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return ``(node, class)`` for candidate nodes whose exact similarity to another node meets the threshold."""
    clusters = _find_candidate_clusters(nodes, rule).withColumnRenamed("class", "group")
    candidates = checkpoint(
        nodes.select("node", "key", "bytes", "brief").join(clusters, "node")
    )
    load = least(
        greatest(col("bytes") / BLOCK_BYTES, lit(1 / BLOCK_ROWS)), lit(1.0)
    ).alias("load")
    payloads = join_lookup(
        texts, candidates.select("key", "node", "brief"), ["key"], "inner", rescan=True
    )
    payloads = payloads.drop("key").dropDuplicates(["node"])
    return connect_within_groups(
        candidates.select("group", "node", load), payloads, partial(_text_matcher, rule)
    )


def _assign_clusters(
    docs: DataFrame, id_column: str, text: str, rule: SimilarityConfig
) -> DataFrame:
    """Return each row's ``key``, ``leader`` (the key of its cluster's canonical row), ``class_size`` and ``kept``."""
    texts = docs.select(
        row_key(id_column, text).alias("key"), as_column(text).alias("text")
    )
    signatures = checkpoint(
        _compute_signatures(texts, rule).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    fingerprint_groups = signatures.groupBy("fingerprint").agg(
        F.min("row").alias("node"), count("*").alias("rows")
    )
    rows = join_lookup(
        signatures,
        fingerprint_groups.filter(col("rows") > 1).drop("rows"),
        ["fingerprint"],
        rescan=True,
    )
    rows = rows.withColumn("node", coalesce("node", "row"))

    clusters = _verify_clusters(texts, rows.filter(col("node") == col("row")), rule)
    rows = join_lookup(rows.select("key", "row", "node"), clusters, ["node"])
    rows = checkpoint(
        rows.select("key", "row", coalesce("class", "node").alias("class"))
    )
    canonical_rows = rows.groupBy("class").agg(
        F.min(struct("key", "row")).alias("first"), count("*").alias("class_size")
    )
    return join_lookup(
        rows, canonical_rows.filter(col("class_size") > 1), ["class"], rescan=True
    ).select(
        "key",
        coalesce("first.key", "key").alias("leader"),
        coalesce("class_size", lit(1)).alias("class_size"),
        (coalesce("first.row", "row") == col("row")).alias("kept"),
    )


def find_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    rule: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Cluster near-duplicate documents, returning each row's id, ``class_id``, ``class_size`` and ``kept``.

    A cluster is a connected component of the similarity graph. Its ``class_id`` is its lowest id (nulls first),
    and only that row is marked ``kept``. Texts are compared in full, ignoring case and punctuation. Texts
    shorter than a shingle match only if they have the same words, and texts without words only if they have
    the same characters; null is treated as empty. Rows with null or duplicate ids are compared by their own
    text, and at most one of a set of identical rows is kept. Other columns are ignored. Empty input produces
    empty output.
    """
    id_columns = col("key.id").alias(id_column), col("leader.id").alias("class_id")
    return _assign_clusters(docs, id_column, text, rule).select(
        *id_columns, "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    rule: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, preserving all columns regardless of their names."""
    key_col = unique_column_name(docs, "key")
    duplicates = _assign_clusters(docs, id_column, text, rule).filter(~col("kept"))
    is_canonical = (col("key") == col("leader")).alias("leads")
    duplicates = checkpoint(
        duplicates.select(col("key").alias(key_col), is_canonical).distinct()
    )
    keyed = docs.withColumn(key_col, row_key(id_column, text))
    deduplicated = join_lookup(
        keyed, duplicates.select(key_col), [key_col], "left_anti", rescan=True
    )
    # If a canonical row has exact duplicates, the anti join removes every copy, so one must be added back.
    keys_to_restore = duplicates.filter("leads").select(key_col)
    if keys_to_restore.count():
        deduplicated = deduplicated.unionByName(
            join_lookup(
                keyed, keys_to_restore, [key_col], "left_semi", rescan=True
            ).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)
