"""Extract the main text of web pages by diffing each against the page with the nearest URL on the same host.

Neighbouring pages share a template, so the lines in their longest common subsequence are removed. Markup
heuristics cover the cases that diffing cannot: ads and comments that vary between pages, hosts with a single
page, and paragraphs that two articles happen to share.

Only line hashes are shuffled and compared. Pages are sorted by URL and grouped into blocks, so even a large host
is distributed across tasks, and each page is aligned with at most a few others.
"""

from __future__ import annotations

from collections.abc import Sequence
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_repeat,
    col,
    explode,
    first,
    flatten,
    floor,
    length,
    lit,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from datalathe.functions.columns import as_column
from datalathe.llm.html_lines import (
    ARTICLE,
    FURNITURE,
    LINK,
    MAIN,
    PROSE,
    extract_text_lines,
)
from datalathe.llm.scanning import make_text_udf
from datalathe.llm.subsequences import lcs_mask
from datalathe.llm.url_rules import extract_host, extract_path
from datalathe.operators.joins import FINGERPRINT_COLUMNS, join_lookup, with_fingerprint
from datalathe.operators.ordering import number_rows

BLOCK_PAGES = 256
# Number of pages on each side of a page to consider as its reference page for diffing.
NUM_NEIGHBOURS = 4
# A neighbour that leaves less than this fraction of a page's text is a near duplicate and cannot reveal the template.
MIN_UNIQUE_FRACTION = 0.05
# Drop text outside a declared main region if the region holds at least this fraction of the remaining text.
MIN_MAIN_FRACTION = 0.2

_EXTRACTION_SCHEMA = "kept array<struct<start: int, length: int>>, partner_path string, shared_lines int, marked_lines int"


class PageOutline(NamedTuple):
    """A page's host and path, with the hash, length and markup flags of each line."""

    host: str
    path: str
    hashes: np.ndarray
    sizes: np.ndarray
    marks: np.ndarray


def rank_neighbours(pages: Sequence[PageOutline], index: int) -> list[PageOutline]:
    """Rank a page's same-host neighbours in the sorted ``pages`` by longest common path prefix, then by distance."""
    page = pages[index]
    window = range(
        max(index - NUM_NEIGHBOURS, 0), min(index + NUM_NEIGHBOURS + 1, len(pages))
    )
    candidates = [
        i for i in window if i != index and page.host and pages[i].host == page.host
    ]
    candidates.sort(
        key=lambda i: (-len(commonprefix([page.path, pages[i].path])), abs(i - index))
    )
    return [pages[i] for i in candidates]


def find_template_lines(
    page: PageOutline, neighbours: Sequence[PageOutline]
) -> tuple[np.ndarray, str | None]:
    """Return a mask of the lines a page shares with its reference page, and that page's path if there is one.

    The reference page is the nearest neighbour that shares some lines but not the longest content line, which
    would suggest a duplicate. The fallback is the neighbour with the smallest overlap.
    """
    weights = page.sizes * (page.marks & (FURNITURE | LINK) == 0)
    best_match = (np.zeros(len(weights), bool), None)
    max_unique_chars = MIN_UNIQUE_FRACTION * weights.sum()
    for neighbour in neighbours:
        shared_mask = lcs_mask(page.hashes, neighbour.hashes)
        if shared_mask.any() and not shared_mask[weights.argmax()]:
            return shared_mask, neighbour.path
        if shared_mask.any() and weights[~shared_mask].sum() > max_unique_chars:
            best_match = (shared_mask, neighbour.path)
            max_unique_chars = weights[~shared_mask].sum()
    return best_match


def _classify_page_lines(page: PageOutline, neighbours: Sequence[PageOutline]) -> tuple:
    """Classify a page's lines as content or boilerplate and return the ``_EXTRACTION_SCHEMA`` fields."""
    shared_mask, reference_path = find_template_lines(page, neighbours)
    is_candidate = ~shared_mask | (page.marks == MAIN | ARTICLE | PROSE)
    keep_mask = (
        is_candidate
        & (page.marks & FURNITURE == 0)
        & (page.marks & (LINK | ARTICLE) != LINK)
    )
    for region in (ARTICLE, MAIN):
        region_mask = keep_mask & (page.marks & region > 0)
        if (
            page.sizes[region_mask].sum()
            >= MIN_MAIN_FRACTION * page.sizes[keep_mask].sum()
        ):
            keep_mask = region_mask
    spans = (
        np.flatnonzero(np.diff(keep_mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
    return (
        [(start, stop - start) for start, stop in spans],
        reference_path,
        (~is_candidate).sum(),
        (is_candidate & ~keep_mask).sum(),
    )


def _parse_pages(pages: pa.Array) -> list[list]:
    decoded = (
        (raw or b"").decode(errors="replace")
        for raw in pages.cast(pa.large_binary()).to_pylist()
    )
    lines = [list(extract_text_lines(page)) for page in decoded]
    return [
        [[line.text for line in page] for page in lines],
        [[line.marks for line in page] for page in lines],
    ]


def _extract_lines(html: Column) -> Column:
    return make_text_udf(_parse_pages, "texts array<string>, marks array<tinyint>")(
        html
    )


def _diff_against_neighbours(keyed_df: DataFrame, trust_markup: bool) -> DataFrame:
    """Compute the ``_EXTRACTION_SCHEMA`` fields for each ``(host, html)`` fingerprint.

    Identical pages are processed once, using their smallest path.
    """
    outline = struct(
        transform("lines.texts", lambda line: xxhash64(line)).alias("hashes"),
        transform("lines.texts", length).alias("sizes"),
        (
            col("lines.marks")
            if trust_markup
            else array_repeat(lit(0), size("lines.marks"))
        ).alias("marks"),
    )
    outlines_df = keyed_df.withColumn("lines", _extract_lines(col("html"))).withColumn(
        "of", outline
    )
    deduped_df = outlines_df.groupBy("host", *FINGERPRINT_COLUMNS).agg(
        F.min("path").alias("path"), first("of").alias("of")
    )
    ordered_df, _ = number_rows(
        deduped_df, ["host", "path", *FINGERPRINT_COLUMNS], "place"
    )
    # Replicate pages near a block boundary into the adjacent block, where they serve only as neighbours.
    block_ids = (
        floor((col("place") + offset) / BLOCK_PAGES)
        for offset in (-NUM_NEIGHBOURS, 0, NUM_NEIGHBOURS)
    )
    blocks_df = ordered_df.withColumn(
        "block", explode(array_distinct(array(*block_ids)))
    )
    blocks_df = blocks_df.withColumn(
        "is_own", floor(col("place") / BLOCK_PAGES) == col("block")
    )
    schema = StructType(
        [
            *keyed_df.select(*FINGERPRINT_COLUMNS).schema,
            *StructType.fromDDL(_EXTRACTION_SCHEMA),
        ]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def classify_block(block: pa.Table) -> pa.Table:
        rows = block.sort_by("place").to_pylist()
        pages = [
            PageOutline(
                row["host"],
                row["path"],
                *(np.array(values, int) for values in row["of"].values()),
            )
            for row in rows
        ]
        results = (
            (
                *(row[name] for name in FINGERPRINT_COLUMNS),
                *_classify_page_lines(pages[i], rank_neighbours(pages, i)),
            )
            for i, row in enumerate(rows)
            if row["is_own"]
        )
        return pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, fields, strict=True)) for fields in results],
            arrow_schema,
        )

    return blocks_df.groupBy("block").applyInArrow(classify_block, schema)


def extract_main_text(
    pages: DataFrame,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
    trust_markup: bool = True,
) -> DataFrame:
    """Return each input row's id, ``url``, main ``text``, ``n_chars`` and extraction diagnostics.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank
    line. ``shared_lines`` counts lines removed because they also occur in the reference page at ``partner_path``,
    and ``marked_lines`` counts those removed based on markup. If ``trust_markup`` is false, only diffing is used.

    Pages of any length are parsed in full; null HTML produces empty text. A page has no reference page if its URL
    is null or has no host, or if its neighbours are duplicates of it or share no lines. Ties between equally near
    neighbours are broken by the earlier path. Duplicate rows get identical results, and empty input produces empty
    output. Ids are passed through unchanged, and other columns are ignored.
    """
    df = pages.select(*map(as_column, (id_column, url, html))).toDF("id", "url", "html")
    url_parts_df = df.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    keyed_df = with_fingerprint(
        url_parts_df.withColumn("page", struct("host", "html")), "page"
    ).drop("page")
    classified_df = join_lookup(
        keyed_df,
        _diff_against_neighbours(keyed_df, trust_markup),
        FINGERPRINT_COLUMNS,
        rescan=True,
    )
    kept_lines = transform(
        "kept", lambda span: F.slice("lines.texts", span["start"] + 1, span["length"])
    )
    text_df = classified_df.withColumn("lines", _extract_lines(col("html"))).withColumn(
        "text", array_join(flatten(kept_lines), "\n\n")
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return text_df.select(
        col("id").alias(id_column),
        "url",
        "text",
        n_chars,
        *StructType.fromDDL(_EXTRACTION_SCHEMA).names[1:],
    )
