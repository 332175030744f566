"""Choose the spans of a benchmark's items that documents are searched for. Built-in functions only.

Every item is read in three ways. Its template fits copies with other values. The exact reading goes word for word,
whatever the case and the context. In the loose reading a name fits any one plain word, for copies in a single case.

Wording that many items have in common, such as an instruction, tells nothing about any of them. It is neither
indexed nor counted, so a window of a document meets only a few items, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    floor,
    get,
    greatest,
    lit,
    max_by,
    min_by,
    replace,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from datalathe.llm.tables import row_key
from datalathe.llm.templates import (
    is_slot,
    build_text_variants,
    window_hash,
    explode_windows,
)
from datalathe.operators.joins import join_lookup
from datalathe.runtime import checkpoint


def _normalize_items(items: DataFrame, width: int) -> DataFrame:
    """The distinct readings of all items. Of those with one template, the lowest id stands for all."""
    given = items.select(row_key("item_id", "text").alias("owner"), "text")
    # A copy in one case throughout shows no names, and line breaks keep capitalised words from forming one name.
    renderings = (
        (col("text"), (False, True), False),
        (F.lower("text"), (False,), False),
        (replace("text", lit(" "), lit("\n")), (False,), True),
    )
    plain, lower, loose = (
        build_text_variants(given.withColumn("text", text), kinds).withColumn(
            "loose", lit(is_loose)
        )
        for text, kinds, is_loose in renderings
    )
    readings = plain.union(lower).union(
        loose.filter(array_contains("template", "<name>"))
    )
    recurrences = transform(
        "tokens", lambda token: array_position("tokens", token)
    ).alias("recurrences")
    alike = readings.groupBy("exact", "loose", "template", recurrences)
    firsts = alike.agg(F.min(struct("owner", "tokens")).alias("of"))
    item = struct(
        "of.owner.id",
        "of.owner.text_hash",
        "exact",
        "loose",
        xxhash64("template").alias("reading"),
    )
    narrowed = F.least(size("template"), lit(width)).alias("width")
    return checkpoint(
        firsts.select(item.alias("item"), "exact", "of.tokens", "template", narrowed)
    )


def _with_item_frequency(rows: DataFrame) -> DataFrame:
    """Add the number of different items that have each row's ``hash``."""
    counts = rows.groupBy("hash").agg(count_distinct("item.text_hash").alias("sharers"))
    return join_lookup(rows, counts, ["hash"], rescan=True)


def _expanded_span_bounds(least: int) -> Column:
    """The spans that stretch a window over ``least`` of its item's ``literals``; the whole item if it has fewer."""
    start = col("start")
    stop = col("start") + col("width")
    spare = size("literals") - least

    def rank(place: Column, back: int) -> Column:
        return F.least(
            greatest(size(F.filter("literals", lambda at: at < place)) - back, lit(0)),
            spare,
        )

    def span(first: Column) -> Column:
        opening = get("literals", first)
        closing = get("literals", first + least - 1)
        return array(F.least(start, opening), greatest(stop, closing + 1))

    spans = transform(sequence(rank(stop, least), rank(start, 0)), span)
    return when(spare >= 0, spans).otherwise(array(array(lit(0), size("tokens"))))


def _build_spans(
    rows: DataFrame, first: Column, length: Column, lead: Column, width: int
) -> DataFrame:
    """A span of each row's reading, under the ``hash`` of the window ``lead`` tokens into it."""
    return rows.select(
        "item",
        "exact",
        "width",
        size("tokens").alias("item_tokens"),
        first.alias("item_start"),
        lead.alias("lead"),
        window_hash(first + lead, width).alias("hash"),
        F.slice("template", first + 1, length).alias("pattern"),
        F.slice("tokens", first + 1, length).alias("given"),
    )


def _literal_count(pattern: Column) -> Column:
    return size(F.filter(pattern, lambda token: ~is_slot(token)))


def _build_window_spans(windows: DataFrame, width: int, least: int) -> DataFrame:
    """A span per window. One that is mostly slots would fit any table or list, so it is widened to ``least`` literals.

    An item shorter than a window is one window of its own ``width``, and with too few literals has no template span.
    """
    start = col("start")
    literals = array_compact(
        transform("template", lambda token, place: when(~is_slot(token), place))
    )
    telling = _literal_count(F.slice("template", start + 1, width)) >= least
    plain = array(array(start, start + col("width")))
    has_form = (size("literals") > 0) & (col("width") == width)
    span = explode(
        when(col("exact") | telling, plain).when(has_form, _expanded_span_bounds(least))
    )
    first = col("span")[0]
    length = col("span")[1] - col("span")[0]
    slots = transform(F.slice("template", first + 1, length), is_slot)
    first_literal = array_position(slots, False).cast("int") - 1
    spanned = windows.withColumn("literals", when(~telling, literals)).withColumn(
        "span", span
    )
    return _build_spans(
        spanned, first, length, F.least(first_literal, length - col("width")), width
    )


def _build_loose_spans(readings: DataFrame, width: int, least: int) -> DataFrame:
    """Names cannot be hashed here. So each stretch hangs on its longest ``least`` tokens in a row without a name."""
    anchor = F.slice("template", col("start") + 1, least)
    letters = F.length(array_join(F.filter(anchor, lambda token: ~is_slot(token)), ""))
    anchors = explode_windows(readings.withColumn("width", lit(least))).filter(
        ~array_contains(anchor, "<name>")
    )
    stretches = anchors.filter(letters > 0).groupBy("item", floor(col("start") / width))
    best = stretches.agg(
        max_by(struct("*"), struct(letters, "start")).alias("best")
    ).select("best.*")
    start, around = col("start"), width + least
    first = greatest(start - around, lit(0))
    spans = _build_spans(
        best, first, start + least + around - first, start - first, width
    )
    return spans.filter(
        (2 * _literal_count(col("pattern")) >= size("pattern"))
        & (size("pattern") >= width)
    )


def index_benchmark(items: DataFrame, width: int, max_sharers: int) -> DataFrame:
    """The spans to look for, each with the ``own`` places that count and its item's number of ``own_tokens``.

    A window of more than ``max_sharers`` items is common wording. An item that consists of nothing else must occur
    whole and word for word.
    """
    readings = _normalize_items(items, width)
    least = (width + 1) // 2
    is_common = col("sharers") > max_sharers
    windows = _with_item_frequency(
        explode_windows(readings).withColumn("hash", window_hash(col("start"), width))
    )
    covered = explode(sequence("start", col("start") + col("width") - 1))
    common = (
        windows.filter(is_common)
        .select("item", covered)
        .groupBy("item")
        .agg(collect_set("col").alias("common"))
    )

    def with_own_places(spans: DataFrame, common_places: Column) -> DataFrame:
        own = array_except(
            sequence("item_start", col("item_start") + size("pattern") - 1),
            common_places,
        )
        return spans.withColumns(
            {"own": own, "own_tokens": col("item_tokens") - size(common_places)}
        )

    strict = windows.filter(~col("item.loose"))
    loose = readings.filter(col("item.loose"))
    spans = _with_item_frequency(
        checkpoint(
            _build_window_spans(strict, width, least).union(
                _build_loose_spans(loose, width, least)
            )
        )
    )
    none = array().cast("array<int>")
    rare = with_own_places(
        spans.filter(~is_common).join(common, "item", "left"), coalesce("common", none)
    )
    telling = checkpoint(
        rare.filter(size("own") > 0).drop("sharers", "common").distinct()
    )

    left_out = (
        windows.filter("exact").join(telling, "item", "left_anti").groupBy("item")
    )
    rarest = left_out.agg(
        min_by(struct("*"), struct("sharers", "start")).alias("of")
    ).select("of.*")
    whole = _build_spans(rarest, lit(0), size("tokens"), col("start"), width)
    return checkpoint(telling.unionByName(with_own_places(whole, none)))
