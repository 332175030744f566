"""Read texts as templates, in which numbers, names and units are typed slots. Built-in functions only."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    explode,
    get,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    when,
    xxhash64,
)

# English number words, and the units that may follow a number. A unit may also end in "s".
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
    "seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million"
).split()
UNITS = (
    "mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches ft foot feet "
    "yard mile mg g kg gram kilogram ton tonne oz ounce lb pound ml l liter litre cup pint quart gallon "
    "s sec second min minute h hr hour day week month year mph kph cent dollar euro yen rupee percent degree "
    "watt volt joule calorie byte kb mb gb"
).split()

_NAME_PATTERN = r"\p{Lu}\p{Ll}[\p{L}\p{M}]*+"
_TOKEN_PATTERN = rf"{_NAME_PATTERN}(?: {_NAME_PATTERN}){{0,2}}|[\p{{L}}\p{{M}}]++|\p{{Sc}}?\p{{N}}++(?:[.,:/]\p{{N}}++){{0,6}}%?"
# These apply in turn to tokens that each follow a tab.
_PLACEHOLDERS = (
    (
        rf"\t(?:[\p{{Sc}}\p{{N}}][^\t]*|(?i:{'|'.join(NUMBER_WORDS)})(?![^\t]))",
        "\t<number>",
    ),
    (rf"<number>\t(?i:(?:{'|'.join(UNITS)})s?)(?![^\t])", "<number>\t<unit>"),
    (r"\t\p{Lu}\p{Ll}[^\t]*", "\t<name>"),
)


def extract_tokens(text: Column) -> Column:
    """Words and numbers without punctuation; up to three capitalised words in a row are one token."""
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def build_template(tokens: Column) -> Column:
    """The tokens in lower case, with ``<number>``, ``<unit>`` and, for capitalised words, ``<name>``."""
    line = concat(lit("\t"), array_join(tokens, "\t"))
    for pattern, placeholder in _PLACEHOLDERS:
        line = regexp_replace(line, pattern, placeholder)
    return split(lower(ltrim(line, lit("\t"))), "\t")


def is_slot(token: Column) -> Column:
    """Whether a token of a template is a placeholder."""
    return token.startswith("<")


def build_text_variants(texts: DataFrame, kinds: Iterable[bool]) -> DataFrame:
    """The ``tokens`` and ``template`` of ``(owner, text)`` rows. An ``exact`` reading has single words and no slots."""
    tokens = texts.select("owner", extract_tokens(col("text")).alias("tokens"))
    exact = col("exact")
    words = split(lower(array_join("tokens", " ")), " ")
    return (
        tokens.withColumn("exact", explode(when(size("tokens") > 0, lit(list(kinds)))))
        .withColumn("tokens", when(exact, words).otherwise(col("tokens")))
        .withColumn(
            "template",
            when(exact, col("tokens")).otherwise(build_template(col("tokens"))),
        )
    )


def explode_windows(readings: DataFrame) -> DataFrame:
    """A row for each ``start`` at which a window of the reading's ``width`` fits."""
    last = size("tokens") - col("width")
    return readings.withColumn(
        "start", explode(when(last >= 0, sequence(lit(0), last)))
    )


def window_hash(start: Column, widest: int) -> Column:
    """The hash of the reading's ``width`` tokens of its template from ``start`` on."""
    parts = (
        when(col("width") > offset, get("template", start + offset))
        for offset in range(widest)
    )
    return xxhash64("exact", *parts)
