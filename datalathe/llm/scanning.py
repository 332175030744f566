"""Turn batches of texts into arrays of characters and word hashes inside tasks."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BATCH_BYTES = 2**17
OTHER, DIGIT, MARK, LETTER, CAPITAL = range(5)

_CHAR_CLASS_BY_CATEGORY = {"N": DIGIT, "M": MARK, "L": LETTER}
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly, by the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def extend_hash(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """The hashes of sequences after one more value each. Their high bits are the well-mixed ones."""
    return (hashes + values) * _HASH_BASE


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    return (
        CAPITAL if category == "Lu" else _CHAR_CLASS_BY_CATEGORY.get(category[0], OTHER)
    )


class CharacterBatch:
    """A batch of texts end to end, each between two spaces of its own. Null counts as empty.

    ``folded`` holds the lower-cased code points, ``kinds`` their classes and ``bounds`` the edges of the texts.
    """

    def __init__(self, texts: pa.Array):
        padded = [
            f" {(raw or b'').decode(errors='replace')} "
            for raw in texts.cast(pa.large_binary()).to_pylist()
        ]
        codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        counts = np.bincount(codes)
        present = np.flatnonzero(counts)
        lower = np.zeros(len(counts), np.uint64)
        kinds = np.zeros(len(counts), np.uint8)
        lower[present] = [ord(chr(code).lower()[0]) for code in present]
        kinds[present] = [_classify_char(chr(code)) for code in present]
        self.folded = lower.take(codes)
        self.kinds = kinds.take(codes)
        self.bounds = np.cumsum([0, *map(len, padded)])


class WordBatch:
    """The runs of letters, marks and digits in a batch of texts.

    Word ``i`` spans the characters ``starts[i]`` to ``stops[i]`` and belongs to text ``owners[i]``. Text
    ``t`` has the words ``bounds[t]`` to ``bounds[t + 1]``. ``hashes`` ignore case.
    """

    def __init__(self, texts: pa.Array):
        self.characters = CharacterBatch(texts)
        folded = self.characters.folded
        inside = self.characters.kinds != OTHER
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.stops = edges[0::2], edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.characters.bounds)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self._sums = np.cumsum(
            folded * np.full(len(folded), _HASH_BASE, np.uint64).cumprod()
        )
        self._inverses = np.full(len(folded), _HASH_BASE_INVERSE, np.uint64).cumprod()
        self.hashes = self.hash_spans(self.starts, self.stops)

    def hash_spans(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hashes of any runs of characters, from the differences of a running polynomial."""
        return mix64(
            (self._sums[stops - 1] - self._sums[starts - 1])
            * self._inverses[starts - 1]
        )


def slice_by_bytes(texts: pa.Array) -> list[slice]:
    """Cut a column into runs of whole texts of about ``BATCH_BYTES``, whose arrays fit the processor's cache."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 2
    cuts = np.flatnonzero(np.diff((sizes.cumsum() - sizes) // BATCH_BYTES, prepend=-1))
    return [slice(start, stop) for start, stop in pairwise([*cuts, len(texts)])]


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, cut by the ``short_slices`` of their ``text`` column."""
    for batch in batches:
        yield from (batch[part] for part in slice_by_bytes(batch["text"]))


def make_text_udf(
    compute: Callable[[pa.Array], Sequence], schema: str
) -> Callable[[Column], Column]:
    """A column function from texts to structs of ``schema``, whose fields ``compute`` derives batch by batch."""
    struct = StructType.fromDDL(schema)
    kind = to_arrow_type(struct)

    def as_structs(columns: Sequence) -> pa.Array:
        return pa.StructArray.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, kind, strict=True)], type=kind
        )

    def apply(texts: pa.Array) -> pa.Array:
        parts = [as_structs(compute(texts[part])) for part in slice_by_bytes(texts)]
        return pa.chunked_array(parts, kind).combine_chunks()

    return arrow_udf(apply, struct)
