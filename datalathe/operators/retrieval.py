"""Chunk and embed documents, and build prompts and answers from retrieved chunks."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
)

from datalathe.functions.columns import ColumnLike
from datalathe.functions.text import WHITESPACE
from datalathe.operators.batches import map_batches
from datalathe.operators.inference import ModelLoader, apply_model

Encoder = Callable[[DataFrame, str], DataFrame]

# Chunk size and overlap in characters, separators in priority order, and the embedding dimension.
CHUNK_SIZE = 500
CHUNK_OVERLAP = 50
SEPARATORS = ("\n\n", "\n", " ")
DIMENSIONS = 384
# Question-answering prompt. The placeholders are the context and the question.
PROMPT_TEMPLATE = "Answer the question based ONLY on the following context:\n%s\n\nQuestion: %s\nAnswer:"

# Long alphanumeric runs are split into several tokens so that different long codes get different vectors.
_WORD_PATTERN = r"[\p{L}\p{N}]{1,24}"


def _chunk_spans(
    text: str, begin: int, end: int, size: int, overlap: int, separators: Sequence[str]
) -> Iterator[slice]:
    """Yield the chunk slices of ``text[begin:end]``, splitting on the highest-priority separator present.

    Oversized segments are split recursively with the remaining separators.
    """
    sep_index = next(
        (i for i, sep in enumerate(separators) if text.find(sep, begin, end) >= 0), None
    )
    if sep_index is None:
        starts = range(begin, max(end - overlap, begin + 1), size - overlap)
        yield from (slice(start, min(start + size, end)) for start in starts)
        return
    matches = re.compile(re.escape(separators[sep_index])).finditer(text, begin, end)
    boundaries, start = [begin, *(match.start() for match in matches), end], begin
    for left, right in pairwise(boundaries):
        if right - left >= size:
            yield slice(start, left)
            yield from _chunk_spans(
                text, left, right, size, overlap, separators[sep_index + 1 :]
            )
            start = right
        elif right - start > size:
            yield slice(start, left)
            start = boundaries[
                bisect_left(boundaries, max(left - overlap, right - size))
            ]
    yield slice(start, end)


def split_text(
    text: str, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> list[str]:
    """Split a text into non-empty chunks with surrounding whitespace stripped."""
    chunks = (
        text[span].strip(WHITESPACE)
        for span in _chunk_spans(text, 0, len(text), size, overlap, SEPARATORS)
    )
    return [chunk for chunk in chunks if chunk]


def chunk_documents(
    documents: DataFrame,
    id_column: str,
    text: str,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
) -> DataFrame:
    """Split documents into ``(id, chunk_no, chunk_text)`` rows without a shuffle. Supports streaming DataFrames.

    Chunks have at most ``size`` characters, break at paragraph, line or word boundaries where possible, and
    overlap the previous chunk by up to ``overlap`` characters of whole segments.
    """
    if not 0 <= overlap < size:
        raise ValueError("The overlap must be smaller than the chunk size.")

    def split_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch[text].dictionary_encode()
        chunks = [
            split_text(unique_text, size, overlap)
            for unique_text in texts.dictionary.to_pylist()
        ]
        return [pa.array(chunks, pa.list_(pa.string())).take(texts.indices)]

    chunked = map_batches(
        documents.select(id_column, text),
        split_batch,
        "chunks array<string>",
        keep=[id_column],
    )
    return chunked.select(
        id_column, posexplode("chunks").alias("chunk_no", "chunk_text")
    )


def hashed_encoder(df: DataFrame, text: str) -> DataFrame:
    """Add an L2-normalized ``embedding`` of binary hashed unigram and bigram features.

    The embedding captures lexical rather than semantic similarity. It needs no fitting, so identical texts
    get identical vectors across jobs.
    """
    rows = df.withColumn(
        "_words",
        regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD_PATTERN), 0),
    )
    rows = NGram(n=2, inputCol="_words", outputCol="_pairs").transform(rows)
    rows = rows.withColumn("_terms", concat("_words", "_pairs"))
    rows = HashingTF(
        numFeatures=DIMENSIONS, binary=True, inputCol="_terms", outputCol="_marks"
    ).transform(rows)
    rows = Normalizer(inputCol="_marks", outputCol="_unit").transform(rows)
    return rows.select(
        *df.columns, vector_to_array(col("_unit"), "float32").alias("embedding")
    )


def model_encoder(load_model: ModelLoader) -> Encoder:
    """Wrap a sentence-embedding model as a replacement for ``hashed_encoder``."""
    return lambda df, text: df.withColumn(
        "embedding", apply_model(text, load_model, "array<float>")
    )


def build_prompts(
    contexts: ColumnLike, question: ColumnLike, template: str = PROMPT_TEMPLATE
) -> Column:
    """Fill the template with the retrieved texts, one per line in rank order, and the question."""
    return format_string(template, array_join(contexts, "\n"), question)


def _closest_sentence(prompt: str) -> str:
    context, _, question = prompt.partition("\n")[2].rpartition("\n\nQuestion: ")
    terms = set(re.findall(r"\w+", question.removesuffix("Answer:").lower()))
    sentences = re.split(r"(?<=[.!?])\s+|\n", context)
    return max(
        sentences,
        key=lambda sentence: len(
            terms.intersection(re.findall(r"\w+", sentence.lower()))
        ),
    ).strip()


def extractive_model() -> Callable[[list[str]], list[str]]:
    """Return a stub language model that extracts the context sentence sharing the most words with the question."""
    return lambda prompts: [_closest_sentence(prompt) for prompt in prompts]
