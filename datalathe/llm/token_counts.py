"""Maintain token counts incrementally under edits, without re-encoding whole documents.

Each document has a segment tree. Its leaves are short runs of pre-tokens, and every node stores the
character and token counts of its subtree. An edit locates the affected leaves by character offset, re-encodes
only those, and updates the sums in their ancestors.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, greatest, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from datalathe.functions.columns import as_column
from datalathe.llm.scanning import split_batches
from datalathe.operators.joins import LookupTable

LEAF_CHARS = 256
MAX_VOCABULARY_BYTES = 32 * 2**20
TREE_SCHEMA = "text string, chars array<int>, tokens array<int>, n_tokens long, token_change long, encoded_chars long"

# Pre-tokenisation pattern for byte-level BPE: contractions, words, numbers, punctuation and whitespace.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A match always ends at a pre-token boundary, regardless of the context around the two adjacent characters.
_SAFE_BOUNDARY_PATTERN = regex.compile(r"\p{L}(?=\P{L})|\p{N}(?=\P{N})|\S(?=\s)")
_PRE_TOKEN_CACHE_SIZE = 2**18

TokenCounter = Callable[[str], int]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary, stored as a rank file with one Base64 token and its rank per line."""

    ranks: bytes

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a rank file, by default ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``. Only the driver needs it."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        )
        if file.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{file} is too large to be sent to every task.")
        return cls(file.read_bytes())

    def counter(self) -> TokenCounter:
        """Return a function that counts the tokens in a text. Special tokens are treated as ordinary text."""
        fields = self.ranks.split()
        ranks = dict(
            zip(
                map(base64.b64decode, fields[0::2]), map(int, fields[1::2]), strict=True
            )
        )
        encoding = tiktoken.Encoding(
            "one pre-token", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        count_tokens = lru_cache(_PRE_TOKEN_CACHE_SIZE)(
            lambda pre_token: len(encoding.encode_ordinary(pre_token))
        )
        pre_tokenise = regex.compile(PRE_TOKEN_PATTERN).findall
        return lambda text: sum(map(count_tokens, pre_tokenise(text, concurrent=False)))


class Edit(NamedTuple):
    """A replacement of the zero-based character range ``[start, stop)``."""

    start: int
    stop: int
    replacement: str


def _split_into_leaves(text: str, count: TokenCounter) -> list[tuple[int, int]]:
    """Return ``(characters, tokens)`` counts for chunks of about ``LEAF_CHARS``; the last may be twice as long."""
    leaves, start = [], 0
    while start < len(text):
        boundary = len(text) - start > 2 * LEAF_CHARS and _SAFE_BOUNDARY_PATTERN.search(
            text, start + LEAF_CHARS
        )
        stop = boundary.end() if boundary else len(text)
        leaves.append((stop - start, count(text[start:stop])))
        start = stop
    return leaves


@dataclass
class TokenTree:
    """Segment tree of character and token counts.

    Nodes use a heap layout: the root is at 1, the children of ``i`` at ``2i`` and ``2i + 1``. Leaves may be empty.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: list[tuple[int, int]]) -> TokenTree:
        """Build a tree from ``(characters, tokens)`` leaves."""
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [(0, 0)] * capacity + leaves + [(0, 0)] * (capacity - len(leaves))
        tree = cls(*map(list, zip(*nodes, strict=True)))
        for node in range(capacity - 1, 0, -1):
            tree._add_children(node)
        return tree

    @classmethod
    def of(cls, text: str, count: TokenCounter) -> TokenTree:
        """Build a tree by encoding the full text."""
        return cls.over(_split_into_leaves(text, count))

    def _add_children(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing ``position``, which is clamped to the text."""
        position = max(0, min(position, self.chars[1] - 1))
        node = 1
        start = 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start, node = start + self.chars[node], node + 1
        return node, start

    def replace(self, first: int, last: int, leaves: list[tuple[int, int]]) -> None:
        """Replace leaves ``first`` through ``last``, rebuilding the tree if the new leaves do not fit."""
        free_slots = last - first + 1 - len(leaves)
        if free_slots < 0:
            nodes = list(zip(self.chars, self.tokens, strict=True))
            rebuilt = self.over(
                [
                    leaf
                    for leaf in nodes[len(nodes) // 2 : first]
                    + leaves
                    + nodes[last + 1 :]
                    if leaf[0]
                ]
            )
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        for node, leaf in enumerate(leaves + [(0, 0)] * free_slots, first):
            self.chars[node], self.tokens[node] = leaf
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self._add_children(node)


def _group_edits_by_region(
    tree: TokenTree, edits: Iterable[Edit]
) -> list[tuple[int, int, list[Edit]]]:
    """Group edits into leaf-aligned regions that cover them plus one character of context on each side."""
    regions: list[tuple[int, int, list[Edit]]] = []
    for edit in sorted(edits):
        (_, start), (last_leaf, last_start) = tree.locate(edit.start - 1), tree.locate(
            max(edit.start, edit.stop)
        )
        stop = last_start + tree.chars[last_leaf]
        region_edits = []
        if regions and start <= regions[-1][1]:
            start, previous_stop, region_edits = regions.pop()
            stop = max(stop, previous_stop)
        region_edits.append(edit)
        regions.append((start, stop, region_edits))
    return regions


def apply_edits_to_tree(
    text: str, tree: TokenTree, edits: Iterable[Edit], count: TokenCounter
) -> tuple[str, int]:
    """Apply edits to ``text``, updating its tree in place. Return the new text and the re-encoded character count."""
    reversed_parts = []
    prefix_end = len(text)
    encoded_chars = 0
    for start, stop, region_edits in reversed(_group_edits_by_region(tree, edits)):
        parts, cursor = [], start
        for edit in region_edits:
            parts += [text[cursor : max(cursor, edit.start)], edit.replacement]
            cursor = max(cursor, edit.start, edit.stop)
        region_text = "".join(parts) + text[cursor:stop]
        tree.replace(
            tree.locate(start)[0],
            tree.locate(stop - 1)[0],
            _split_into_leaves(region_text, count),
        )
        reversed_parts += [text[stop:prefix_end], region_text]
        prefix_end = start
        encoded_chars = encoded_chars + len(region_text)
    return text[:prefix_end] + "".join(reversed(reversed_parts)), encoded_chars


def _map_trees(
    rows: DataFrame,
    id_column: str,
    vocabulary: Vocabulary,
    row_fn: Callable[..., tuple],
) -> DataFrame:
    """Map each row to ``TREE_SCHEMA`` by calling ``row_fn`` with a token counter and every column except ``id``."""
    output_schema = StructType(
        [rows.schema["id"], *StructType.fromDDL(TREE_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count = None
        for batch in split_batches(batches):
            count = count or vocabulary.counter()
            trees = (
                row_fn(count, **row) for row in batch.drop_columns("id").to_pylist()
            )
            yield pa.record_batch(
                [batch["id"], *zip(*trees, strict=True)], schema=arrow_schema
            )

    return rows.mapInArrow(process_partition, output_schema).withColumnRenamed(
        "id", id_column
    )


def _build_tree_row(count: TokenCounter, text: str) -> tuple:
    tree = TokenTree.of(text, count)
    return text, tree.chars, tree.tokens, tree.tokens[1], tree.tokens[1], len(text)


def _update_tree_row(
    count: TokenCounter,
    text: str,
    chars: list[int],
    tokens: list[int],
    edits: list[dict] | None,
) -> tuple:
    tree = TokenTree(chars, tokens)
    previous_count = tokens[1]
    revised_text, encoded_chars = apply_edits_to_tree(
        text, tree, [Edit(**edit) for edit in edits or ()], count
    )
    return (
        revised_text,
        tree.chars,
        tree.tokens,
        tree.tokens[1],
        tree.tokens[1] - previous_count,
        encoded_chars,
    )


def _build_and_update_tree_row(
    count: TokenCounter, text: str, edits: list[dict] | None
) -> tuple:
    tree = TokenTree.of(text, count)
    return _update_tree_row(count, text, tree.chars, tree.tokens, edits)


def _select_texts(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    return docs.select(
        as_column(id_column).alias("id"),
        coalesce(as_column(text), lit("")).alias("text"),
    )


def _with_edits(rows: DataFrame, edits: DataFrame, id_column: str) -> DataFrame:
    """Join the deduplicated ``edits`` on ``id``. Edits grow with the corpus, so only hot keys are broadcast."""
    start = greatest(col("start"), lit(0))
    edits_by_id_df = (
        edits.where(col("start").isNotNull() & as_column(id_column).isNotNull())
        .select(
            as_column(id_column),
            start,
            greatest("stop", start),
            coalesce("replacement", lit("")),
        )
        .toDF("id", "start", "stop", "replacement")
        .groupBy("id", "start", "replacement")
        .agg(F.max("stop").alias("stop"))
        .groupBy("id")
        .agg(collect_list(struct(*Edit._fields)).alias("edits"))
    )
    return LookupTable(edits_by_id_df, ["id"]).attach_by_shuffle(rows)


def build_token_trees(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id and the ``TREE_SCHEMA`` columns for each input row; ``n_tokens`` is the token count.

    Store the result to apply edits later. Texts are never truncated, and no shuffle is needed. Null texts are
    treated as empty and have no tokens. Ids are passed through unchanged, and other columns are ignored.
    Empty input produces an empty result.
    """
    return _map_trees(
        _select_texts(docs, id_column, text), id_column, vocabulary, _build_tree_row
    )


def apply_edits(
    trees: DataFrame,
    edits: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
) -> DataFrame:
    """Update the trees with one revision, given as rows of the id, ``start``, ``stop`` and ``replacement``.

    Offsets are zero-based character positions in the stored text and are clamped to its bounds. Where edits
    overlap, each character is removed once and the replacements are ordered by start, stop and text. Edits are
    deduplicated, so a document never has more edits than its old and new text have characters. A null ``stop``
    inserts and a null ``replacement`` deletes; edits with a null ``start`` or an unmatched id are ignored.
    Duplicate rows of a document each receive its edits, and empty ``trees`` produce an empty result.
    ``token_change`` is the change in token count and ``encoded_chars`` the number of characters re-encoded.
    Intended for stored trees; otherwise use ``build_revised_trees``.
    """
    rows = trees.select(as_column(id_column).alias("id"), "text", "chars", "tokens")
    return _map_trees(
        _with_edits(rows, edits, id_column), id_column, vocabulary, _update_tree_row
    )


def build_revised_trees(
    docs: DataFrame,
    edits: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Run ``build_token_trees`` and ``apply_edits`` in one pass, using one Python worker and vocabulary per task."""
    docs_with_edits = _with_edits(
        _select_texts(docs, id_column, text), edits, id_column
    )
    return _map_trees(
        docs_with_edits, id_column, vocabulary, _build_and_update_tree_row
    )
