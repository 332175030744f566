import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from datalathe.llm.jobs import repetition_report
from datalathe.llm.periodic_runs import find_periodic_runs, find_maximal_runs
from tests.helpers import rows
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, generate_text


def brute_force_runs(
    words: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Find runs by checking every period at every position, keeping the smallest period for each span."""
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for pos in range(len(words) - period + 1):
            if pos == len(words) - period or words[pos] != words[pos + period]:
                if pos + period - start >= max(min_words, min_repeats * period):
                    period_by_span.setdefault((start, pos + period - start), period)
                start = pos + 1
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def brute_force_report(words: list[bytes]) -> tuple:
    runs = brute_force_runs(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    longest_run = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    collapsed_text = b" ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    digests = (
        hashlib.sha256(data).hexdigest()
        for data in (b"".join(b"%d,%d,%d\n" % run for run in runs), collapsed_text)
    )
    return (
        len(runs),
        *(
            (*longest_run, 1000 * longest_run[1] // longest_run[2])
            if runs
            else [None] * 4
        ),
        *digests,
    )


def generate_nested_repeats(rng: random.Random, depth: int = 3) -> list[str]:
    if depth == 0:
        return rng.choices(["a", "A", "é", "a\xa0b"], k=rng.randint(0, 2))
    return [
        word
        for _ in range(2)
        for word in generate_nested_repeats(rng, depth - 1) * rng.randint(1, 5)
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), max_size=9), st.integers(1, 6)),
        max_size=5,
    ),
    st.integers(3, 5),
)
def test_maximal_runs_match_brute_force(segments, min_repeats):
    words = [word for pattern, repeats in segments for word in pattern * repeats]
    runs = find_maximal_runs(
        np.array(words, np.int64), np.full(len(words), len(words)), 1, min_repeats
    )
    assert list(map(tuple, runs.tolist())) == brute_force_runs(words, 1, min_repeats)


def test_repetition_report_matches_brute_force_on_nested_runs(frame):
    rng = random.Random(0)
    separators = [" ", "\r\n", "\t ", "\v"]
    texts = [
        "".join(word + rng.choice(separators) for word in generate_nested_repeats(rng))
        for _ in range(80)
    ]
    expected = [
        (n, *brute_force_report(text.encode().split()))
        for n, text in enumerate([*texts, "", "no run"])
    ]
    assert (
        rows(
            repetition_report(
                frame(DOCS_SCHEMA, list(enumerate([*texts, None, "no run"])))
            )
        )
        == expected
    )
    assert sum(row[1] for row in expected) > 500


def test_collapsing_preserves_whitespace_and_runs_do_not_span_documents(frame):
    texts = [
        "Title\n\nbuy now buy now buy now\tbuy now buy\nEnd ",
        "x x x",
        "x x x",
        "ha " * 5,
        "ha " * 6,
    ]
    result = find_periodic_runs(
        frame(DOCS_SCHEMA, list(enumerate(texts))).coalesce(1)
    ).collect()
    assert [row.collapsed for row in result] == [
        "Title\n\nbuy now\nEnd ",
        *texts[1:4],
        "ha ",
    ]
    assert [list(map(tuple, row.runs)) for row in result] == [
        [(1, 9, 2)],
        [],
        [],
        [],
        [(0, 6, 1)],
    ]


def test_long_periods_and_runs_are_not_truncated(frame):
    texts = [f"start {f'{generate_text(1, 30_001)} ' * 4}end", "go " * 200_000]
    result = find_periodic_runs(frame(DOCS_SCHEMA, list(enumerate(texts)))).collect()
    assert [list(map(tuple, row.runs)) for row in result] == [
        [(1, 120_004, 30_001)],
        [(0, 200_000, 1)],
    ]


def test_handles_edge_cases_column_collisions_and_empty_input(cluttered):
    result = find_periodic_runs(
        cluttered(DOCS_SCHEMA, EDGE_CASE_ROWS).selectExpr(
            "*", "1 as runs", "2 as found"
        )
    ).collect()
    assert list(map(tuple, result)) == [
        (n, len((text or "").split()), [], text or "") for n, text in EDGE_CASE_ROWS
    ]
    assert rows(find_periodic_runs(cluttered(DOCS_SCHEMA, [(1, None)]))) == [
        (1, 0, [], "")
    ]
    assert repetition_report(cluttered(DOCS_SCHEMA, [])).collect() == []


def test_rejects_min_repeats_below_three(frame):
    with pytest.raises(ValueError, match="at least 3 repeats"):
        find_periodic_runs(frame(DOCS_SCHEMA, []), min_repeats=2)
