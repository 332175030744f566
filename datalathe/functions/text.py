"""Text tokenization and keyword extraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    lit,
    lower,
    split,
    struct,
    to_json,
    transform,
)

from datalathe.functions.columns import ColumnLike, as_column

# Words that are too common to be keywords.
STOP_WORDS = (
    "the",
    "is",
    "a",
    "an",
    "of",
    "to",
    "and",
    "in",
    "on",
    "for",
    "with",
    "this",
    "that",
    "it",
    "are",
)
# Punctuation that is stripped from both ends of a keyword.
SENTENCE_PUNCTUATION = ".,!?"
# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Spaces, tabs, line feeds and all ASCII punctuation except the apostrophe.
_TOKEN_DELIMITER_PATTERN = r"[\t\n -&(-/:-@\[-`{-~]+"


def tokenize(column: ColumnLike) -> Column:
    """Split text into lowercase tokens, preserving their order. Null input returns null."""
    return array_remove(split(lower(column), _TOKEN_DELIMITER_PATTERN), "")


def strip_whitespace(column: ColumnLike) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only plain spaces."""
    return btrim(as_column(column), lit(WHITESPACE))


def extract_keywords(
    column: ColumnLike, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Return lowercase words without surrounding sentence punctuation or stop words, keeping order and duplicates."""
    words = array_remove(split(lower(column), r"(?U)\s+"), "")
    stripped_words = transform(
        words, lambda word: btrim(word, lit(SENTENCE_PUNCTUATION))
    )
    return F.filter(stripped_words, lambda word: ~word.isin(*stop_words))


def response_json(response_type: ColumnLike, result: ColumnLike) -> Column:
    """Serialize ``{"type": ..., "result": ...}`` as JSON. Pass a variant ``result`` if its type differs by row."""
    return to_json(
        struct(
            as_column(response_type).alias("type"), as_column(result).alias("result")
        )
    )
