"""Detect and collapse consecutively repeated word sequences, common in generated spam and looping model output.

The dictionary of basic factors (Karp, Miller and Rosenberg, 1972) assigns an id to every factor (contiguous word
sequence) whose length is a power of two. The occurrences of such a factor within twice its length form an
arithmetic progression, so the offset to its next occurrence is a candidate period. In a run of three or more
periods, take the smallest factor length that is at least the period: the run's factors of that length all give
this candidate, and no others of that length do. Merging adjacent candidates therefore extends each run to its
maximal length and reports it once. A text of n words takes O(n log^2 n) time and O(n) memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from datalathe.functions.columns import as_column
from datalathe.llm.scanning import make_text_udf

RUN_FIELDS = ("start", "length", "period")
RUNS_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
# Words are delimited by ASCII whitespace: spaces, tabs and line breaks.
WORD_DELIMITER_PATTERN = r"[\x20\x09-\x0D]+"
_MIN_SUPPORTED_REPEATS = 3


def _next_occurrence_offsets(
    factor_ids: np.ndarray, text_ends: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each factor length, the factor positions, and the offset to each factor's next occurrence (0 if none).

    A unique factor cannot be part of a longer repeated factor, so it is pruned before the length is doubled.
    """
    n_words = len(factor_ids)
    positions = np.arange(len(factor_ids))
    width = 1
    while len(positions):
        order = np.argsort(factor_ids, kind="stable")
        has_next = np.diff(factor_ids[order], append=-1) == 0
        offsets = np.empty_like(positions)
        offsets[order] = np.diff(positions[order], append=0) * has_next
        yield width, positions, offsets

        has_previous = np.roll(has_next, 1)
        ranks = np.zeros(n_words + 1, np.int64)
        ranks[positions[order]] = np.cumsum(~has_previous) * (has_next | has_previous)
        left_ranks = ranks[positions]
        right_ranks = ranks[positions + width]
        can_extend = (
            (left_ranks > 0)
            & (right_ranks > 0)
            & (positions + 2 * width <= text_ends[positions])
        )
        positions = positions[can_extend]
        factor_ids = (left_ranks * (n_words + 1) + right_ranks)[can_extend]
        width = 2 * width


def find_maximal_runs(
    word_ids: np.ndarray, text_ends: np.ndarray, min_words: int, min_repeats: int
) -> np.ndarray:
    """Return maximal runs as rows of ``RUN_FIELDS``, sorted by start and period.

    ``word_ids`` are integers and must not be shared between texts.
    """
    runs_by_width = [np.zeros((0, len(RUN_FIELDS)), np.int64)]
    for width, positions, offsets in _next_occurrence_offsets(word_ids, text_ends):
        is_candidate = (offsets > width // 2) & (offsets <= width)
        positions = positions[is_candidate]
        periods = offsets[is_candidate]
        start_indices = np.flatnonzero(
            (np.diff(positions, prepend=-2) != 1) | (np.diff(periods, prepend=0) != 0)
        )
        lengths = (
            np.diff(start_indices, append=len(positions))
            - 1
            + width
            + periods[start_indices]
        )
        runs = np.column_stack(
            [positions[start_indices], lengths, periods[start_indices]]
        )
        runs_by_width.append(
            runs[lengths >= np.maximum(min_words, min_repeats * periods[start_indices])]
        )
    runs = np.concatenate(runs_by_width)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _encode_word_ids(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's end offset and dictionary-encoded id. ``content`` must start and end with a space."""
    codes = np.frombuffer(content, np.uint8)
    is_delimiter = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    boundaries = np.append(0, np.flatnonzero(is_delimiter[1:] != is_delimiter[:-1]) + 1)
    segments = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, *map(pa.py_buffer, (boundaries, content))],
    )
    words = segments.take(np.arange(1, len(segments), 2))
    return boundaries[2::2], words.dictionary_encode().indices.to_numpy()


def _remove_byte_ranges(
    content: bytes, start: int, stop: int, cuts: np.ndarray
) -> bytes:
    """Return ``content[start:stop]`` without the ``(from, to)`` byte ranges in ``cuts``, which may overlap."""
    segments = []
    for cut_from, cut_to in sorted(cuts.tolist()):
        segments.append(content[start:cut_from])
        start = max(start, cut_to)
    return b"".join([*segments, content[start:stop]])


def _scan(texts: pa.Array, min_words: int, min_repeats: int) -> list:
    """Compute the ``RUNS_SCHEMA`` columns for a batch of texts, which are concatenated and searched together."""
    raw_texts = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    content = b" ".join([b"", *raw_texts, b""])
    text_starts = np.cumsum([1, *(len(text) + 1 for text in raw_texts)])
    word_ends, word_ids = _encode_word_ids(content)
    word_offsets = np.searchsorted(word_ends, text_starts)
    text_indices = np.repeat(np.arange(len(raw_texts)), np.diff(word_offsets))
    scoped_word_ids = text_indices * len(word_ids) + word_ids
    starts, lengths, periods = find_maximal_runs(
        scoped_word_ids, word_offsets[text_indices + 1], min_words, min_repeats
    ).T

    run_offsets = np.searchsorted(starts, word_offsets)
    runs = pa.StructArray.from_arrays(
        [starts - word_offsets[text_indices[starts]], lengths, periods], RUN_FIELDS
    )
    cuts = np.split(
        word_ends[np.column_stack([starts + periods, starts + lengths]) - 1],
        run_offsets[1:-1],
    )
    collapsed = pa.array(
        map(
            partial(_remove_byte_ranges, content),
            text_starts,
            text_starts[1:] - 1,
            cuts,
        ),
        pa.binary(),
    )
    return [
        np.diff(word_offsets),
        pa.ListArray.from_arrays(run_offsets.astype(np.int32), runs),
        collapsed.view(pa.string()),
    ]


def find_periodic_runs(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    min_words: int = 6,
    min_repeats: int = 4,
) -> DataFrame:
    """Find periodic runs of words, returning each row's id, ``n_words``, ``runs`` and ``collapsed`` text.

    A run is a maximal periodic span of at least ``min_words`` words and at least ``min_repeats`` times its
    smallest period. Its ``start`` is a 0-based word index. Runs are sorted by start and period, and may overlap
    or nest. ``collapsed`` omits every word after the first period of a run, along with the whitespace before
    that word; the rest is unchanged. Texts are never truncated, and no shuffle is needed. Null is treated as
    empty and has no runs. Ids are passed through unchanged and other columns are ignored. Empty input produces
    empty output.
    """
    if min_repeats < _MIN_SUPPORTED_REPEATS:
        raise ValueError(f"A run must have at least {_MIN_SUPPORTED_REPEATS} repeats.")
    scan_udf = make_text_udf(
        partial(_scan, min_words=min_words, min_repeats=min_repeats), RUNS_SCHEMA
    )
    scanned = docs.select(
        as_column(id_column).alias("id"), scan_udf(as_column(text)).alias("found")
    )
    return scanned.select(col("id").alias(id_column), "found.*")
