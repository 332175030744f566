"""Find benchmark questions in documents, also with other numbers, names or units. Built-in functions only.

Both sides are rewritten as templates, in which such values become typed slots. Windows of the templates
are joined by hash, and windows at the same offset form an alignment. An alignment counts if its slots are
consistent: what is one value in the question is one value in the document, and two names stay two names.
A question that consists of values alone has no wording to know it by, and is found only with its own values.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrays_zip,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    flatten,
    forall,
    greatest,
    lit,
    lower,
    min_by,
    posexplode,
    shiftright,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from datalathe.functions.columns import as_column
from datalathe.llm.benchmark_index import index_benchmark
from datalathe.llm.tables import row_key, unique_column_name
from datalathe.llm.templates import (
    is_slot,
    build_text_variants,
    window_hash,
    explode_windows,
)
from datalathe.operators.joins import join_lookup, join_one_to_many
from datalathe.runtime import checkpoint

SIEVE_ROWS = 2**20


@dataclass(frozen=True)
class ContaminationConfig:
    """When a document counts as holding a benchmark item.

    Its consistent alignments, made of windows of ``window`` tokens, must cover ``min_tokens`` of the item's
    tokens or ``min_coverage`` of them. An alignment is consistent if at least ``min_consistency`` of its slots
    raise no conflict. Wording that more than ``max_sharers`` items have in common is left out of all counts.

    An item of less than half a window may occur by chance. It counts only if it has more than one word and is rare:
    in at most ``rare_texts`` documents, or ``rare_share`` of all.
    """

    window: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.7
    min_consistency: float = 0.8
    max_sharers: int = 10
    rare_texts: int = 10
    rare_share: float = 1e-6


def _bloom_filter_windows(windows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Drop nearly all windows whose hash is not wanted before any is shuffled, by a blocked Bloom filter.

    The filter is a table of at most ``SIEVE_ROWS`` 64-bit words, however large the benchmark is. It also tells how
    many tokens ``before`` and ``after`` a window's start the wanted spans can reach.
    """
    word = shiftright("hash", 18).bitwiseAND(SIEVE_ROWS - 1).alias("word")
    mask = reduce(
        Column.bitwiseOR,
        (expr(f"shiftleft(1L, int(shiftright(hash, {n}) & 63))") for n in (0, 6, 12)),
    )
    reach = F.max("lead").alias("before"), F.max(size("pattern") - col("lead")).alias(
        "after"
    )
    sieve = wanted.groupBy(word).agg(bit_or(mask).alias("bits"), *reach)
    return (
        windows.select("*", word)
        .join(broadcast(sieve), "word")
        .filter(col("bits").bitwiseAND(mask) == mask)
    )


def _find_span_matches(texts: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """Each wanted span with every ``owner`` and ``start`` at which its pattern occurs, and the words ``found``."""
    widths = {False: [width]} | dict(
        wanted.groupBy("exact").agg(collect_set("width")).collect()
    )
    own_widths = coalesce(
        *(when(col("exact") == exact, lit(own)) for exact, own in widths.items())
    )
    windows = explode_windows(
        build_text_variants(texts, widths).withColumn("width", explode(own_widths))
    )
    start = col("start")
    origin = greatest(start - col("before"), lit(0))
    near = (
        F.slice(name, origin + 1, start - origin + col("after")).alias(name)
        for name in ("tokens", "template")
    )
    sifted = _bloom_filter_windows(
        windows.withColumn("hash", window_hash(start, width)), wanted
    )
    joined = join_one_to_many(
        sifted.select("owner", "start", "hash", origin.alias("origin"), *near),
        wanted,
        ["hash"],
    )

    def spanned(name: str) -> Column:
        return F.slice(
            name, greatest(start - col("origin"), lit(0)) + 1, size("pattern")
        )

    def fits_loosely(wanted_token: Column, token: Column) -> Column:
        return when(wanted_token == "<name>", ~is_slot(token)).otherwise(
            wanted_token == token
        )

    loosely = forall(
        zip_with("pattern", spanned("template"), fits_loosely), lambda fits: fits
    )
    fitting = (start >= 0) & when(col("item.loose"), loosely).otherwise(
        spanned("template") == col("pattern")
    )
    return (
        joined.withColumn("start", start - col("lead"))
        .filter(fitting)
        .withColumn("found", spanned("tokens"))
    )


def _slot_consistency(slots: Column) -> Column:
    """One less the conflicts per slot: values that gained a second reading, and names that fell together."""

    def variety(among: Column, *fields: str) -> Column:
        return size(
            array_distinct(
                transform(
                    among, lambda slot: concat_ws("\t", *(slot[f] for f in fields))
                )
            )
        )

    names = F.filter(slots, lambda slot: slot["pattern"] == "<name>")
    divided = variety(slots, "pattern", "given", "found") - variety(
        slots, "pattern", "given"
    )
    merged = variety(names, "given", "found") - variety(names, "found")
    return 1 - (divided + merged) / greatest(size(slots), lit(1))


def _find_best_matches(
    texts: DataFrame, items: DataFrame, rules: ContaminationConfig
) -> DataFrame:
    """The verdict on each ``owner`` whose text has a consistent alignment with some item."""
    hits = _find_span_matches(
        texts, index_benchmark(items, rules.window, rules.max_sharers), rules.window
    )
    pairs = hits.select(
        "*", posexplode(arrays_zip("pattern", "given", "found")).alias("offset", "pair")
    )
    token = struct(
        (col("item_start") + col("offset")).alias("place"),
        col("pair.pattern"),
        *(lower(col("pair")[side]).alias(side) for side in ("given", "found")),
    )
    of_item = "owner", "item", "item_tokens", "own_tokens"
    alignments = (
        pairs.filter(array_contains("own", token["place"]))
        .groupBy(*of_item, (col("start") - col("item_start")).alias("shift"))
        .agg(collect_set(token).alias("tokens"))
        .withColumn(
            "slots", F.filter("tokens", lambda aligned: is_slot(aligned["pattern"]))
        )
        .filter(_slot_consistency(col("slots")) >= rules.min_consistency)
    )
    matched_tokens = size(array_distinct(flatten(collect_set("tokens.place")))).alias(
        "matched_tokens"
    )
    changed_slots = F.min(
        size(F.filter("slots", lambda slot: slot["given"] != slot["found"]))
    ).alias("changed_slots")
    matches = checkpoint(
        alignments.groupBy(*of_item).agg(matched_tokens, changed_slots)
    )

    short = (
        matches.filter(2 * col("item_tokens") < rules.window)
        .groupBy("item", "item_tokens")
        .count()
    )
    rare_up_to = max(rules.rare_texts, rules.rare_share * texts.count())
    everyday = short.filter((col("item_tokens") == 1) | (col("count") > rare_up_to))
    matches = join_lookup(
        matches,
        everyday.select("item", lit(True).alias("everyday")),
        ["item"],
        rescan=True,
    )
    coverage = (col("matched_tokens") / col("own_tokens")).alias("coverage")
    covered = (col("matched_tokens") >= rules.min_tokens) | (
        coverage >= rules.min_coverage
    )
    leaked = covered & col("everyday").isNull()
    item_id = col("item.id").alias("item_id")
    match = struct(
        leaked.alias("contaminated"),
        item_id,
        coverage,
        "matched_tokens",
        "changed_slots",
    )
    rank = struct(~leaked, -coverage, "changed_slots", -col("matched_tokens"), "item")
    return (
        matches.groupBy("owner")
        .agg(min_by(match, rank).alias("best"))
        .select("owner", "best.*")
    )


def _match_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str,
    text: str,
    rules: ContaminationConfig,
) -> DataFrame:
    texts = docs.select(
        row_key(id_column, text).alias("owner"), as_column(text).alias("text")
    )
    return _find_best_matches(texts, benchmark.select("item_id", "text"), rules)


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """One row per input row: its id, ``contaminated``, and its best match among the ``(item_id, text)`` items.

    The match is given by ``item_id``, ``coverage``, ``matched_tokens`` and ``changed_slots``, which is 0 for a
    verbatim copy. Ties go to the fewest changes and then the lowest ``item_id``. Texts of any length are
    searched whole. An item shorter than a window must occur whole, and with its own values unless it has half a
    window of other words. Texts without words, null or not, match nothing on either side; neither does an empty
    benchmark. Without a match ``item_id`` is null and the figures are 0. Rows with null or repeated ids are each
    judged by their own text. Other columns are ignored, and an empty table gives no rows.
    """
    verdicts = _match_documents(docs, benchmark, id_column, text, rules)
    judged = join_lookup(
        docs.select(row_key(id_column, text).alias("owner")), verdicts, ["owner"]
    )
    filled = judged.fillna(
        {
            "contaminated": False,
            "coverage": 0.0,
            "matched_tokens": 0,
            "changed_slots": 0,
        }
    )
    return filled.select(col("owner.id").alias(id_column), *verdicts.columns[1:])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """The rows that ``find_leaks`` finds clean, with all their columns, whatever those are called."""
    key = unique_column_name(docs, "owner")
    leaks = _match_documents(docs, benchmark, id_column, text, rules).filter(
        "contaminated"
    )
    keyed = docs.withColumn(key, row_key(id_column, text))
    return join_lookup(
        keyed, leaks.select(col("owner").alias(key)), [key], "left_anti", rescan=True
    ).drop(key)
