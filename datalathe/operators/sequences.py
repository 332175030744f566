"""Encode lines of text as word ids and build next-word training examples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    desc,
    element_at,
    explode,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from datalathe.functions.columns import ColumnLike, as_column
from datalathe.functions.text import tokenize
from datalathe.operators.joins import join_lookup
from datalathe.operators.ordering import row_index

PADDING_ID = 0


def token_position(line: ColumnLike, offset: ColumnLike) -> Column:
    """Pack a token's line and offset into one numeric sort key. Unlike a struct, it supports hash aggregation."""
    return as_column(line).cast("decimal(19,0)") * 2**31 + as_column(offset)


def assign_word_ids(counts: DataFrame) -> DataFrame:
    """Assign a 1-based ``word_id`` to ``(word, n, first_seen)`` rows by descending count, then first occurrence."""
    indexed = row_index(counts, [desc("n"), "first_seen"])
    return indexed.select(
        "word", (col("row_index") + PADDING_ID + 1).alias("word_id"), "n"
    )


def build_vocabulary(lines: DataFrame, text: str, line_no: str) -> DataFrame:
    """Return each distinct ``word`` in a corpus with its ``word_id`` and occurrence count ``n``."""
    words = lines.select(line_no, posexplode(tokenize(text)).alias("offset", "word"))
    first_seen = F.min(token_position(line_no, "offset")).alias("first_seen")
    return assign_word_ids(words.groupBy("word").agg(count("*").alias("n"), first_seen))


def _map_array_elements(
    lines: DataFrame, id_column: str, items: ColumnLike, mapping: DataFrame
) -> DataFrame:
    """Map each line's array elements through a two-column lookup table.

    Returns the id, the mapped values in their original order and the number of unmatched elements dropped.
    """
    source, target = mapping.columns
    exploded = lines.select(id_column, posexplode_outer(items).alias("offset", source))
    matched = sort_array(
        collect_list(when(col(target).isNotNull(), struct("offset", target)))
    )
    n_unmatched = (count("offset") - count(target)).cast("int")
    return (
        join_lookup(exploded, mapping, [source], rescan=True)
        .groupBy(id_column)
        .agg(matched[target], n_unmatched)
    )


def encode_lines(
    lines: DataFrame, id_column: str, text: str, vocabulary: DataFrame
) -> DataFrame:
    """Encode each line as ``word_ids``. Out-of-vocabulary words are dropped and counted in ``n_unknown``."""
    encoded = _map_array_elements(
        lines, id_column, tokenize(text), vocabulary.select("word", "word_id")
    )
    return encoded.toDF(id_column, "word_ids", "n_unknown")


def decode_lines(
    encoded: DataFrame, id_column: str, word_ids: str, vocabulary: DataFrame
) -> DataFrame:
    """Decode each line's word ids into the space-separated string ``decoded``, skipping padding."""
    words = _map_array_elements(
        encoded, id_column, word_ids, vocabulary.select("word_id", "word")
    )
    return words.toDF(id_column, "words", "padding").select(
        id_column, array_join("words", " ").alias("decoded")
    )


def prefix_sequences(encoded: DataFrame, word_ids: str) -> DataFrame:
    """Replace ``word_ids`` with one row per ``prefix`` of two or more ids, along with its ``prefix_length``."""
    lengths = when(size(word_ids) >= 2, sequence(lit(2), size(word_ids)))
    prefixes = encoded.withColumn("prefix_length", explode(lengths))
    return prefixes.withColumn(
        "prefix", F.slice(word_ids, 1, col("prefix_length"))
    ).drop(word_ids)


def pad_left(word_ids: ColumnLike, width: int) -> Column:
    """Left-pad ``word_ids`` to exactly ``width`` ids. Longer arrays are truncated to their last ``width`` ids."""
    padded = concat(
        array_repeat(lit(PADDING_ID).cast("long"), width), as_column(word_ids)
    )
    return F.slice(padded, size(word_ids) + 1, width)


def next_word_examples(
    encoded: DataFrame, word_ids: str, max_len: int | None = None
) -> DataFrame:
    """Build one example per prefix: the last id as ``label`` and the rest as a ``context`` of ``max_len - 1`` ids.

    ``max_len`` defaults to the length of the longest line, so no context is truncated.
    """
    seq_len = max_len or encoded.agg(F.max(size(word_ids))).first()[0] or 1
    context_ids = F.slice("prefix", 1, col("prefix_length") - 1)
    example_columns = {
        "context": pad_left(context_ids, seq_len - 1),
        "label": element_at("prefix", -1),
    }
    return (
        prefix_sequences(encoded, word_ids).withColumns(example_columns).drop("prefix")
    )
