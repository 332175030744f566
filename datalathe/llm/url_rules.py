"""Allow or block URLs by site rules, falling back to association rules mined from labelled URLs."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from datalathe.functions.columns import as_column
from datalathe.operators.joins import join_lookup, join_one_to_many
from datalathe.runtime import checkpoint, create_local_df

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "tokens array<string>, anchor string, support double, confidence double"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


class SiteRule(NamedTuple):
    """An allow or block verdict for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` up to a ``/``, ``?`` or ``#``, or an empty string."""
    host = translate(
        regexp_extract(url, _URL_PARTS_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return coalesce(host, lit(""))


def extract_path(url: Column) -> Column:
    """Return the text after the host up to a ``?`` or ``#``, or an empty string."""
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, 2), lit(""))


def tokenize_url(url: Column) -> Column:
    """Split a URL into distinct lowercase tokens, each prefixed with ``host:``, ``path:`` or ``query:``."""

    def extract_tokens(prefix: str, group: int) -> Column:
        words = regexp_extract_all(
            lower(regexp_extract(url, _URL_PARTS_PATTERN, group)), lit(r"\p{L}+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(
            extract_tokens("host", 1),
            extract_tokens("path", 2),
            extract_tokens("query", 3),
        )
    )


def _join_matching_rules(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join each row to the rules whose tokens are a subset of its ``words``.

    The rules form an inverted index in which each rule appears once, keyed by its rarest token.
    """
    probe_df = df.withColumn("anchor", explode("words"))
    return join_one_to_many(probe_df, rules_df, ["anchor"], rescan=True).filter(
        size(array_except("tokens", "words")) == 0
    )


def _find_frequent_items(occurrences_df: DataFrame, min_count: float) -> DataFrame:
    """Find the tokens that are frequent in blocked URLs, merging those that always co-occur into one ``item``.

    Without merging, one high-volume site with n tokens in its URLs would produce 2 ** n frequent itemsets.
    """
    token_counts_df = occurrences_df.groupBy("token").agg(
        count("*").alias("urls"),
        count_if("blocked").alias("blocked_urls"),
        bit_xor("basket").alias("which"),
    )
    cooccurring_groups = token_counts_df.filter(
        col("blocked_urls") >= min_count
    ).groupBy("urls", "blocked_urls", "which")
    tokens = sort_array(collect_list("token"))
    # Prefix the zero-padded count so that a rule's rarest item sorts first.
    item = concat_ws(" ", lpad("urls", 19, "0"), tokens)
    return checkpoint(
        cooccurring_groups.agg(tokens[0].alias("token"), item.alias("item")).drop(
            "which"
        )
    )


def mine_block_rules(
    labelled_df: DataFrame,
    url_column: str = "url",
    label_column: str = "blocked",
    min_support: float = 0.001,
    min_urls: int = 3,
    min_confidence: float = 0.95,
) -> DataFrame:
    """Mine the URL token sets that predict a block with FP-growth, and return them as ``RULE_SCHEMA`` rows.

    A rule must match at least ``min_urls`` blocked URLs, making up at least ``min_support`` of all URLs, and at
    least ``min_confidence`` of its matches must be blocked. Supersets of a shorter rule are pruned. Duplicate
    rows count once and rows with a null are dropped; input without labels yields no rules.
    """
    urls_df = labelled_df.select(
        as_column(url_column).alias("url"),
        as_column(label_column).cast("boolean").alias("blocked"),
    )
    baskets_df = checkpoint(
        urls_df.dropna().distinct().withColumn("basket", xxhash64("url", "blocked"))
    )
    total_count = baskets_df.count()
    min_count = max(min_urls, min_support * total_count)
    if min_count > total_count:
        return create_local_df(labelled_df.sparkSession, [], RULE_SCHEMA)

    occurrences_df = baskets_df.select(
        "basket", "blocked", explode(tokenize_url(col("url"))).alias("token")
    )
    frequent_df = _find_frequent_items(occurrences_df, min_count)
    confidence = col("blocked_urls") / col("urls")
    # Exclude single-item rules from FP-growth: their supersets are pruned anyway, and each doubles the search space.
    rule_columns = array("item"), col("blocked_urls") / total_count, confidence
    single_item_rules_df = frequent_df.filter(confidence >= min_confidence).select(
        *rule_columns
    )
    candidate_items_df = frequent_df.filter(confidence < min_confidence).select(
        "token", "item"
    )
    items_df = join_lookup(
        occurrences_df, candidate_items_df, ["token"], "inner", rescan=True
    )
    labels_df = baskets_df.select("basket", when(col("blocked"), BLOCK).alias("item"))
    basket_items_df = items_df.select("basket", "item").union(labels_df)
    transactions_df = basket_items_df.groupBy("basket").agg(
        collect_set("item").alias("items")
    )
    fp_growth = FPGrowth(
        minSupport=(min_count - 1e-6) / total_count, minConfidence=min_confidence
    )
    mined_df = fp_growth.fit(checkpoint(transactions_df)).associationRules.filter(
        col("consequent") == array(lit(BLOCK))
    )
    mined_df = mined_df.select("antecedent", "support", "confidence").union(
        single_item_rules_df
    )

    tokens_by_rarity = regexp_extract_all(
        array_join(sort_array("antecedent"), " "), lit(r"(\w+:\S+)")
    )
    tokens = sort_array(tokens_by_rarity).alias("tokens")
    anchor = tokens_by_rarity[0].alias("anchor")
    rules_df = checkpoint(mined_df.select(tokens, anchor, "support", "confidence"))
    redundant_df = _join_matching_rules(
        rules_df.select(col("tokens").alias("words")), rules_df
    ).filter(size("words") > size("tokens"))
    return checkpoint(
        rules_df.join(
            redundant_df.select(col("words").alias("tokens")), "tokens", "left_anti"
        )
    )


def _match_site_rule(
    host: Column, path: Column, site_rules: Sequence[SiteRule]
) -> Column:
    """Return the name and verdict of the longest matching rule; block rules take precedence on ties."""
    sorted_rules = sorted(
        site_rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    matches = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def classify_urls(
    pages_df: DataFrame,
    mined_rules_df: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each input row's id, ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence``.

    The longest matching site rule sets the verdict and is reported in ``rule``. Any other URL is blocked if a
    mined rule matches. ``mined_rule`` is the highest-confidence match, with ties broken by support and then by
    tokens. URLs are never truncated. A URL that is null, empty or lacks ``://`` has no host, path or tokens and
    is allowed. Ids are passed through, other columns are ignored, and empty input yields empty output.
    """
    urls_df = pages_df.select(
        as_column(id_column).alias("id"), as_column(url_column).alias("url")
    )
    rule_name = array_join("tokens", " & ").alias("name")
    sort_key = struct((-col("confidence")).alias("doubt"), -col("support"), rule_name)
    best_match_df = (
        _join_matching_rules(
            urls_df.select("url", tokenize_url(col("url")).alias("words")),
            mined_rules_df,
        )
        .groupBy("url")
        .agg(F.min(sort_key))
    )
    joined_df = join_lookup(
        urls_df, best_match_df.toDF("url", "mined"), ["url"], rescan=True
    )
    joined_df = joined_df.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    return joined_df.withColumn(
        "site", _match_site_rule(col("host"), col("path"), site_rules)
    ).select(
        col("id").alias(id_column),
        "host",
        "path",
        col("site.name").alias("rule"),
        coalesce(
            "site.verdict", when(col("mined").isNull(), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        col("mined.name").alias("mined_rule"),
        (-col("mined.doubt")).alias("confidence"),
    )
