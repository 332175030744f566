"""Exact deduplication with salted aggregation to handle skew, using only built-in Spark functions.

Duplicates are aggregated in three stages: within each input partition (the partial aggregate), within each salted
digest group, and across salts. Every stage groups by the full text, so the digest only affects partitioning and
hash collisions are harmless. A text with ``n`` copies is distributed over about ``sqrt(n)`` salts, of which each
input partition uses only a few. This keeps map-side aggregation effective while also spreading rows that share
an id. Digests too rare to overload a task are not salted and are final after the second stage, so most of the
corpus is shuffled only once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    lit,
    max_by,
    pmod,
    posexplode,
    sha2,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from datalathe.functions.columns import as_column
from datalathe.runtime import checkpoint

MAX_SALTED_DIGESTS = 100_000
SALTS_PER_PARTITION = 16

TextFunction = Callable[[Column], Column]


def _add_digest_and_salt(
    docs: DataFrame,
    id_column: str,
    text: str,
    normalise: TextFunction | None,
    digest: TextFunction,
    *extra_columns: Column,
) -> DataFrame:
    """Return ``(id, content, digest, salt)`` and the extra columns; ``salt`` is null for infrequent digests."""
    content = coalesce(as_column(text), lit(""))
    content = normalise(content) if normalise else content
    df = docs.select(
        as_column(id_column).alias("id"), content.alias("content"), *extra_columns
    )
    df = df.withColumn("digest", digest(col("content")))
    # Fewer than MAX_SALTED_DIGESTS digests can exceed this fraction of the rows, which bounds the broadcast size.
    hot_digests = (
        df.groupBy("digest")
        .count()
        .filter(col("count") > max(1, docs.count() // MAX_SALTED_DIGESTS))
    )
    salt_counts = checkpoint(
        hot_digests.select("digest", ceil(sqrt("count")).alias("salts"))
    )
    # The salt does not depend on row order within a partition, so a retried task assigns the same salts.
    salt_hash = xxhash64(
        spark_partition_id(), pmod(xxhash64("id"), lit(SALTS_PER_PARTITION))
    )
    return df.join(broadcast(salt_counts), "digest", "left").withColumn(
        "salt", pmod(salt_hash, "salts")
    )


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    normalise: TextFunction | None = None,
    digest: TextFunction = xxhash64,
) -> DataFrame:
    """Return each input row's id with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts of any length are compared in full, after applying ``normalise`` if given; null is treated as empty.
    Each duplicate group keeps its largest id, with null ids ranked lowest. Exactly one row per group is ``kept``,
    even if that row is repeated. Other columns are ignored, and empty input produces empty output.
    """
    partial_groups = (
        _add_digest_and_salt(docs, id_column, text, normalise, digest)
        .groupBy("digest", "salt", "content")
        .agg(sort_array(collect_list(struct("id")), asc=False).alias("members"))
        .withColumn("text_sha256", sha2("content", 256))
    )
    is_salted = col("salt").isNotNull()
    partial_groups = checkpoint(
        partial_groups.withColumn("content", when(is_salted, col("content")))
    )

    top_member = col("members")[0].withField("salt", col("salt"))
    size = F.size("members").cast("long")
    salted_groups = partial_groups.filter(is_salted)
    totals = salted_groups.groupBy("digest", "content").agg(
        F.max(top_member).alias("winner"), F.sum(size).alias("group_size")
    )
    unsalted_groups = partial_groups.filter(~is_salted).withColumns(
        {"winner": top_member, "group_size": size}
    )
    groups = unsalted_groups.unionByName(
        salted_groups.join(totals, ["digest", "content"])
    )
    return groups.select("*", posexplode("members").alias("place", "member")).select(
        col("member.id").alias(id_column),
        col("winner.id").alias("keep_id"),
        "group_size",
        ((col("place") == 0) & col("salt").eqNullSafe(col("winner.salt"))).alias(
            "kept"
        ),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    digest: TextFunction = xxhash64,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, preserving all columns regardless of their names.

    Full rows are shuffled with their text to avoid a join back to the input. Ties on text and id are broken by a
    hash of the remaining columns.
    """
    aliases = {
        name: f"column_{position}"
        for position, name in enumerate(docs.columns)
        if name != text
    }
    payload = struct(
        as_column(text).isNull().alias("no_text"),
        *(as_column(c).alias(a) for c, a in aliases.items()),
    )
    rank = struct(
        as_column(id_column).alias("id"), xxhash64(to_json(payload)).alias("tie")
    )
    agg_exprs = (max_by("rest", "rank").alias("rest"), F.max("rank").alias("rank"))

    df = _add_digest_and_salt(
        docs, id_column, text, None, digest, payload.alias("rest"), rank.alias("rank")
    )
    partial_groups = df.groupBy("digest", "salt", "content").agg(*agg_exprs)
    merged_groups = (
        partial_groups.filter(col("salt").isNotNull())
        .groupBy("digest", "content")
        .agg(*agg_exprs)
    )
    deduped = (
        partial_groups.filter(col("salt").isNull())
        .drop("salt")
        .unionByName(merged_groups)
    )
    original_text = when(~col("rest.no_text"), col("content"))
    return deduped.select(
        *(
            (col("rest")[aliases[c]] if c in aliases else original_text).alias(c)
            for c in docs.columns
        )
    )
