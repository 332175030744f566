import random
from itertools import combinations, product
from statistics import fmean

import pytest

from datalathe.llm.jobs import SITE_RULES
from datalathe.llm.url_rules import (
    RULE_SCHEMA,
    SiteRule,
    classify_urls,
    mine_block_rules,
)
from datalathe.runtime import create_local_df
from tests.helpers import rows

PAGES_SCHEMA = "page_id long, url string"
LABELLED_URLS_SCHEMA = "url string, blocked boolean"
# Synthetic sites. "free" and "games" are blocked only in combination; "lottery" is always blocked.
URL_COMPONENTS = list(
    product(
        ("free", "daily", "lottery"), ("games", "news", "books"), ("en", "de"), range(4)
    )
)


def should_block(site: str, section: str) -> bool:
    return site == "lottery" or (site, section) == ("free", "games")


@pytest.fixture(scope="module")
def mined(spark):
    labelled_urls = [
        (f"https://{site}.test/{topic}/{n}?{lang}", should_block(site, topic))
        for site, topic, lang, n in URL_COMPONENTS
    ]
    edge_case_rows = [("https://rare.test/", True)] * 50 + [
        (None, True),
        ("", True),
        ("https://daily.test/", None),
    ]
    return mine_block_rules(
        create_local_df(spark, labelled_urls + edge_case_rows, LABELLED_URLS_SCHEMA)
    )


def test_mined_rules_match_brute_force(mined):
    baskets = [
        (
            {f"host:{site}", "host:test", f"path:{topic}", f"query:{lang}"},
            should_block(site, topic),
        )
        for site, topic, lang, _ in URL_COMPONENTS
    ]
    candidates = {
        frozenset(itemset)
        for tokens, _ in baskets
        for n in range(1, 5)
        for itemset in combinations(tokens, n)
    }
    confident_rules = [
        rule
        for rule in candidates
        if all(blocked for tokens, blocked in baskets if rule <= tokens)
    ]
    minimal_rules = sorted(
        sorted(rule)
        for rule in confident_rules
        if not any(other < rule for other in confident_rules)
    )
    assert rows(mined.select("tokens", "confidence")) == [
        (rule, 1.0) for rule in minimal_rules
    ]
    assert minimal_rules == [["host:free", "path:games"], ["host:lottery"]]


def test_mined_rules_block_unseen_urls_unless_overridden_by_site_rule(
    frame, mined, any_size
):
    urls = [
        "free.new/a/GAMES",
        "free.new/news",
        "games.new/free",
        "m.lottery.new",
        "lottery.gov/",
    ]
    pages = frame(
        PAGES_SCHEMA,
        [
            (n, f"http://{url}")
            for n, url in enumerate([*urls, "free-lottery.new/games"])
        ],
    )
    classified_df = classify_urls(pages, mined, [SiteRule("allow", "gov")])
    assert [
        row[1:]
        for row in rows(
            classified_df.select("page_id", "rule", "verdict", "mined_rule")
        )
    ] == [
        (None, "block", "host:free & path:games"),
        (None, "allow", None),
        (None, "allow", None),
        (None, "block", "host:lottery"),
        ("gov/", "allow", "host:lottery"),
        (None, "block", "host:lottery"),
    ]


def test_frequent_host_with_long_urls_yields_single_rule(frame):
    path = "/".join(a + b for a, b in product("abcdefgh", repeat=2))
    labelled_urls = [(f"http://busy.test/{path}/{n}", True) for n in range(40)]
    labelled_urls += [(f"http://calm.test/{n}", False) for n in range(80)]
    ((tokens, support),) = rows(
        mine_block_rules(frame(LABELLED_URLS_SCHEMA, labelled_urls)).select(
            "tokens", "support"
        )
    )
    assert len(tokens) == 65 and support == pytest.approx(1 / 3)


def test_frequently_cooccurring_tokens_yield_one_rule_each(frame):
    words = [a + b for a, b in product("abcde", "fghijklm")]
    labelled_urls = [
        (
            f"http://blog.test/{'-'.join(other for other in words if other != word)}",
            True,
        )
        for word in words
    ]
    labelled_urls += [(f"http://blog.test/{n}", False) for n in range(80)]
    assert rows(
        mine_block_rules(frame(LABELLED_URLS_SCHEMA, labelled_urls)).select("tokens")
    ) == [([f"path:{word}"],) for word in words]


def test_rules_from_noisy_labels_match_brute_force_and_generalize(frame):
    rng = random.Random(0)
    baskets = [
        {f"path:{word}" for word in rng.sample("abcdefgh", 3)} for _ in range(1200)
    ]
    true_labels = [
        "path:a" in tokens or {"path:b", "path:c"} <= tokens for tokens in baskets
    ]
    noisy_labels = [blocked != (rng.random() < 0.05) for blocked in true_labels[:800]]
    urls = [
        f"http://{n}/{'/'.join(token[-1] for token in tokens)}"
        for n, tokens in enumerate(baskets)
    ]
    rules = mine_block_rules(
        frame(LABELLED_URLS_SCHEMA, list(zip(urls, noisy_labels, strict=False))),
        min_confidence=0.85,
    )

    candidates = {
        frozenset(itemset)
        for tokens in baskets
        for n in (1, 2, 3)
        for itemset in combinations(tokens, n)
    }
    labels_by_rule = {
        rule: [
            blocked
            for tokens, blocked in zip(baskets, noisy_labels, strict=False)
            if rule <= tokens
        ]
        for rule in candidates
    }
    confident_rules = {
        rule: fmean(labels)
        for rule, labels in labels_by_rule.items()
        if sum(labels) >= 3 and fmean(labels) >= 0.85
    }
    minimal_rules = sorted(
        (sorted(rule), confident_rules[rule])
        for rule in confident_rules
        if not any(other < rule for other in confident_rules)
    )
    assert rows(rules.select("tokens", "confidence")) == [
        (rule, pytest.approx(confidence)) for rule, confidence in minimal_rules
    ]
    classified_rows = rows(
        classify_urls(frame(PAGES_SCHEMA, list(enumerate(urls))[800:]), rules).select(
            "page_id", "verdict"
        )
    )
    assert [verdict == "block" for _, verdict in classified_rows] == true_labels[800:]


def test_site_rules_handle_edge_case_rows_and_column_collisions(cluttered, mined):
    long_path = "/x" * 50_000 + "/games"
    cases = [
        (
            "HTTP://WWW.Example.NET/en/a?b=/c#d",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://net/", "net", "/", "net/", "block"),
        (
            "x://É.example.com/de/\n://org/fr/",
            "É.example.com",
            "/de/\n://org/fr/",
            "example.com/de/",
            "block",
        ),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        (f"http://free.test{long_path}", "free.test", long_path, None, "block"),
        *((url, "", "", None, "allow") for url in ("example.net/", "", None)),
    ]
    ids = [None, *range(1, len(cases))]
    pages = cluttered(
        PAGES_SCHEMA, [(n, case[0]) for n, case in zip(ids, cases, strict=True)] * 2
    )
    result = rows(
        classify_urls(pages, mined, SITE_RULES).drop("mined_rule", "confidence")
    )
    assert (
        result[::2]
        == result[1::2]
        == [(n, *case[1:]) for n, case in zip(ids, cases, strict=True)]
    )


def test_block_takes_precedence_among_equal_length_site_rules(frame):
    tied_rules = [SiteRule("allow", "a.test", "/"), SiteRule("block", "test", "/b/")]
    classified_df = classify_urls(
        frame(PAGES_SCHEMA, [(1, "http://a.test/b/")]),
        frame(RULE_SCHEMA, []),
        tied_rules,
    )
    assert rows(classified_df.select("rule", "verdict")) == [("test/b/", "block")]


def test_handles_empty_input(frame, mined):
    assert rows(mine_block_rules(frame(LABELLED_URLS_SCHEMA, []))) == []
    assert (
        rows(
            mine_block_rules(
                frame(
                    LABELLED_URLS_SCHEMA,
                    [(f"http://a.test/{n}", False) for n in range(5)],
                )
            )
        )
        == []
    )
    assert rows(classify_urls(frame(PAGES_SCHEMA, []), mined)) == []
