"""Mix sources according to target weights, filling each source's budget with whole documents.

Each source is repeated for as many full epochs as fit in its target. Filling the remainder is a subset-sum
problem that depends only on the document count per length, so it is solved on the length histogram rather
than on individual documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    sequence,
    try_divide,
    when,
)

from datalathe.functions.columns import ColumnLike, as_column, constant_array
from datalathe.functions.numeric import seeded_hash
from datalathe.llm.tables import row_key, unique_column_name
from datalathe.operators.joins import LookupTable, join_group_values, join_null_safe
from datalathe.operators.ordering import row_index, add_running_aggregates
from datalathe.runtime import checkpoint, get_shuffle_partitions

COPIES_PER_TASK = 10_000
# Initial and maximum budget reserved for the knapsack solver, whose DP table uses ten bytes per unit of budget.
FIRST_RESERVE, MAX_RESERVE = 2**15, 2**23


def word_count(text: ColumnLike) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(
        regexp_count(as_column(text), lit(r"[^\x20\x09-\x0D]+")), lit(0)
    ).cast("long")


def _binary_split(count: int) -> Iterator[int]:
    """Split ``count`` into 1, 2, 4, ... and a remainder, so that every number up to ``count`` is a subset sum."""
    size = 1
    while count > 0:
        yield min(size, count)
        count, size = count - size, size * 2


def bounded_knapsack(
    lengths: Sequence[int], counts: Sequence[int], budget: int, seed: int = 0
) -> list[int]:
    """Return the count to select per length so that the total is closest to ``budget``; ties go to the lower total."""
    limit = 2 * budget
    selected_counts = [0] * len(lengths)
    items = [
        (i, n)
        for i, length in enumerate(lengths)
        for n in _binary_split(min(counts[i], limit // length))
    ]
    # Try single documents first and favor frequent lengths, so that the selection resembles a random sample.
    sort_keys = np.random.default_rng(seed).exponential(size=len(lengths)) / np.maximum(
        counts, 1
    )
    items.sort(key=lambda item: (item[1], sort_keys[item[0]]))

    reachable = np.arange(limit + 1) == 0
    last_item = np.zeros(limit + 1, np.int32)
    for item_index, (i, n) in enumerate(items):
        if reachable[budget]:
            break
        item_size = n * lengths[i]
        new_sums = (
            np.flatnonzero(reachable[:-item_size] & ~reachable[item_size:]) + item_size
        )
        reachable[new_sums], last_item[new_sums] = True, item_index
    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    while total:
        i, n = items[last_item[total]]
        selected_counts[i] += n
        total -= n * lengths[i]
    return selected_counts


def _allocate_proportionally(
    lengths: Sequence[int], counts: Sequence[int], budget: int
) -> list[int]:
    """Select about the same fraction of documents per length, within ``budget``. Lengths must be ascending."""
    total_size = math.sumprod(lengths, counts)
    selected_counts = []
    cumulative_size = 0
    allocated_size = 0
    for length, count in zip(lengths, counts, strict=True):
        cumulative_size += length * count
        selected_counts.append(
            min(
                count,
                (cumulative_size * budget // total_size - allocated_size) // length,
            )
        )
        allocated_size += selected_counts[-1] * length
    return selected_counts


def allocate_budget(
    lengths: Sequence[int],
    counts: Sequence[int],
    budget: int,
    seed: int = 0,
    reserve: int = FIRST_RESERVE,
    max_reserve: int = MAX_RESERVE,
) -> list[int]:
    """Scale ``bounded_knapsack`` to a budget of any size. Lengths must be positive and ascending.

    A proportional allocation runs first, which preserves the length distribution. It leaves the knapsack solver
    ``reserve`` plus at most twice the longest length. The reserve is increased while a closer total may exist,
    so the result is optimal unless even ``max_reserve`` is too small to reach the optimum.
    """
    proportional_budget = max(0, budget - reserve - max(lengths, default=0))
    base_counts = _allocate_proportionally(lengths, counts, proportional_budget)
    remaining_counts = [
        count - base for count, base in zip(counts, base_counts, strict=True)
    ]
    extra_counts = bounded_knapsack(
        lengths, remaining_counts, budget - math.sumprod(lengths, base_counts), seed
    )
    selected_counts = [
        base + extra for base, extra in zip(base_counts, extra_counts, strict=True)
    ]
    is_optimal = proportional_budget == 0 or 2 * abs(
        math.sumprod(lengths, selected_counts) - budget
    ) <= math.gcd(*lengths)
    if is_optimal or reserve >= max_reserve:
        return selected_counts
    return allocate_budget(lengths, counts, budget, seed, 4 * reserve, max_reserve)


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source: str = "source"
) -> DataFrame:
    """Return ``(source, weight)``, assigning ``weights`` round-robin to sources sorted by code point, nulls last."""
    sources = row_index(
        docs.select(as_column(source).alias("source")).distinct(),
        [asc_nulls_last("source")],
    )
    weight = get(
        constant_array(weights, "double"), (col("row_index") % len(weights)).cast("int")
    )
    return sources.select("source", weight.alias("weight"))


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Return ``(source, source_size, target)``, redistributing any excess over a source's cap by weight."""
    source_sizes = histogram.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    valid_weights = (
        weights.filter(nanvl("weight", lit(0.0)) > 0)
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    weight = col("weight").cast("double")
    cap = col("source_size") * float(max_repeats)
    sources = add_running_aggregates(
        join_null_safe(source_sizes, valid_weights, ["source"], "left"),
        [cap / weight, "source"],
        before={
            "capped": ("sum", when(weight.isNotNull(), cap)),
            "capped_weight": ("sum", weight),
        },
        overall={
            "corpus_size": ("sum", "source_size"),
            "total_weight": ("sum", weight),
        },
    ).fillna(0, ["capped", "capped_weight"])
    # Water-filling: sources reach their caps in this order. Assuming too few or too many capped sources
    # underestimates the budget per unit of weight, so the maximum is the correct value.
    remaining_budget = col("corpus_size") * float(budget_share) - col("capped")
    fill_level = sources.agg(
        F.max(
            try_divide(remaining_budget, col("total_weight") - col("capped_weight"))
        ).alias("level")
    )
    target = least(cap, coalesce(col("level") * weight, lit(0.0)))
    return join_group_values(sources, fill_level, []).select(
        "source", "source_size", target.alias("target")
    )


def _plan_copies(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows of ``(key, source, size)``."""

    def compute_quotas(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("size")
        lengths = rows["size"].to_pylist()
        counts = rows["count"].to_pylist()
        epochs, budget = divmod(
            round(rows["target"][0].as_py()), max(rows["source_size"][0].as_py(), 1)
        )
        n_empty = lengths.count(0)
        extra_counts = [0] * n_empty + allocate_budget(
            lengths[n_empty:], counts[n_empty:], budget, seed
        )
        epoch_counts = [epochs if length else 0 for length in lengths]
        return (
            rows.drop_columns("count")
            .append_column("epochs", [epoch_counts])
            .append_column("extra", [extra_counts])
        )

    sizes = checkpoint(
        sizes.withColumn("size", greatest(col("size").cast("long"), lit(0)))
    )
    histogram = checkpoint(sizes.groupBy("source", "size").count())
    with_targets = join_null_safe(
        histogram,
        _compute_source_targets(histogram, weights, budget_share, max_repeats),
        ["source"],
    )
    # A source of n words has fewer than sqrt(2n) + 1 distinct lengths, which bounds the size of each group.
    quotas = with_targets.groupBy("source").applyInArrow(
        compute_quotas,
        with_targets.drop("count")
        .schema.toNullable()
        .add("epochs", "long")
        .add("extra", "long"),
    )
    ranked = row_index(
        sizes, [seeded_hash(seed, "key"), "key"], ["source", "size"], "turn"
    )
    copies = col("epochs") + (col("turn") < col("extra")).cast("long")
    return join_group_values(ranked, quotas, ["source", "size"]).withColumn(
        "copies", copies
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: ColumnLike,
    id_column: str = "doc_id",
    source: str = "source",
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns one row per input row: its id, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``copies``.

    The budget is ``budget_share`` of the total size, split across sources by the ``(source, weight)`` rows of
    ``weights``. Each target is capped at ``max_repeats`` times the source size, and each document at
    ``max_repeats`` copies. Which documents of a given length get an extra copy depends only on the seed and the
    ids; rows with duplicate or null ids are treated as separate documents. Null is a valid source, and sources
    without a positive weight get no budget. Null or negative sizes count as 0, and those documents are never
    selected. Other columns are ignored. Empty input produces empty output.
    """
    sizes = docs.select(*map(as_column, (id_column, source, size))).toDF(
        "key", "source", "size"
    )
    selected_size = (col("size") * col("copies")).alias("taken")
    plan = _plan_copies(sizes, weights, budget_share, max_repeats, seed)
    return plan.select(
        col("key").alias(id_column),
        "size",
        "source_size",
        "target",
        selected_size,
        "source",
        "copies",
    )


def _replicate_rows(docs: DataFrame, join_key: Column, plan: DataFrame) -> DataFrame:
    """Replicate one row per ``join_key`` by that key's total ``copies`` in the plan, numbering each copy.

    To avoid skew, keys with more than ``COPIES_PER_TASK`` input or output rows are deduplicated before the
    shuffle, then spread across several tasks that each write one range of the copies.
    """
    key_col, copy_col, start_col = (
        unique_column_name(docs, name) for name in ("key", "copy", "first")
    )
    copy_counts = checkpoint(
        plan.groupBy("key")
        .agg(F.sum("copies"), F.count("*"))
        .toDF(key_col, copy_col, "repeats")
    )
    is_hot = greatest(copy_col, "repeats") > COPIES_PER_TASK
    is_selected = col(copy_col) > 0
    hot_keys, regular_keys = (
        copy_counts.filter(condition).drop("repeats")
        for condition in (is_hot, ~is_hot & is_selected)
    )

    def assign_single_range(rows: DataFrame) -> DataFrame:
        return (
            rows.join(regular_keys, key_col)
            .dropDuplicates([key_col])
            .withColumn(start_col, lit(1))
        )

    keyed = docs.withColumn(key_col, join_key)
    if hot_keys.isEmpty():
        ranges = assign_single_range(keyed)
    else:
        hot_lookup = LookupTable(hot_keys, [key_col])
        hot_rows = (
            hot_lookup.attach(keyed, "inner", rescan=True)
            .filter(is_selected)
            .dropDuplicates([key_col])
        )
        range_starts = explode(sequence(lit(1), copy_col, lit(COPIES_PER_TASK)))
        hot_ranges = hot_rows.withColumn(start_col, range_starts).repartition(
            get_shuffle_partitions(docs), key_col, start_col
        )
        ranges = assign_single_range(
            hot_lookup.attach(keyed, "left_anti", rescan=True)
        ).union(hot_ranges)
    range_end = least(copy_col, col(start_col) + COPIES_PER_TASK - 1)
    return ranges.withColumn(copy_col, explode(sequence(start_col, range_end))).drop(
        key_col, start_col
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mixed corpus by replicating rows according to a plan based on word counts; see ``plan_mix``.

    Preserves all columns and appends a 1-based ``copy`` number, adding underscores to that name if it is
    already in use. Rows with the same id, text and source are all represented by copies of one of them.
    """
    join_key = row_key(id_column, text).withField("source", as_column(source))
    sizes = docs.select(
        join_key.alias("key"),
        as_column(source).alias("source"),
        word_count(text).alias("size"),
    )
    return _replicate_rows(
        docs, join_key, _plan_copies(sizes, weights, budget_share, max_repeats, seed)
    )
