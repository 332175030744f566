import base64

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from datalathe.llm import token_counts
from datalathe.llm.jobs import revision_token_counts
from datalathe.llm.token_counts import (
    PRE_TOKEN_PATTERN,
    Edit,
    TokenTree,
    Vocabulary,
    apply_edits,
    build_token_trees,
    apply_edits_to_tree,
)
from tests.helpers import rows
from tests.llm.corpus import DOCS_SCHEMA, LONG_TEXT, EDGE_CASE_ROWS, generate_text

EDITS_SCHEMA = "doc_id long, start long, stop long, replacement string"
TEXT_STRATEGY = st.lists(
    st.sampled_from([*"arels'1.é漢😀 \n\u00a0\x1c", "  ", "'ll", " the"]), max_size=40
).map("".join)
EDITS_STRATEGY = st.lists(
    st.builds(Edit, st.integers(0, 70), st.integers(0, 70), TEXT_STRATEGY), max_size=4
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def count(vocabulary):
    return vocabulary.counter()


@pytest.fixture(scope="module")
def count_whole(vocabulary):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.ranks.splitlines())
    }
    encoding = tiktoken.Encoding(
        "whole", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


def reference_apply_edits(text: str, edits: list[Edit]) -> str:
    chars = [*text, ""]
    for start, stop, _ in edits:
        chars[start:stop] = [""] * len(chars[start:stop])
    for start, _, replacement in sorted(edits, reverse=True):
        chars[min(start, len(text))] = replacement + chars[min(start, len(text))]
    return "".join(chars)


@given(text=TEXT_STRATEGY, revisions=st.lists(EDITS_STRATEGY, max_size=4))
@settings(deadline=None, max_examples=400)
def test_incremental_counts_match_full_encoding(count, count_whole, text, revisions):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_counts, "LEAF_CHARS", 2)
        tree = TokenTree.of(text, count)
        for edits in [[], *revisions]:
            expected = reference_apply_edits(text, edits)
            text, _ = apply_edits_to_tree(text, tree, edits, count)
            assert (text, tree.chars[1], tree.tokens[1]) == (
                expected,
                len(expected),
                count_whole(expected),
            )


def test_persisted_trees_are_updated_incrementally(
    spark, frame, vocabulary, count_whole, tmp_path
):
    docs = frame(DOCS_SCHEMA, [(1, LONG_TEXT), (2, "<|endoftext|>")])
    build_token_trees(docs, vocabulary).write.parquet(f"{tmp_path}/trees")
    trees = spark.read.parquet(f"{tmp_path}/trees")
    text = LONG_TEXT
    for edits in (
        [Edit(5, 90_000, "x"), Edit(200_000, 200_000, generate_text(1, 300))],
        [Edit(len(text), len(text), " end")],
    ):
        trees = apply_edits(
            trees, frame(EDITS_SCHEMA, [(1, *edit) for edit in edits]), vocabulary
        )
        text = reference_apply_edits(text, edits)
    edited, unchanged = sorted(trees.collect())
    assert (edited.text, edited.n_tokens, edited.token_change) == (
        text,
        count_whole(text),
        1,
    )
    assert 0 < edited.encoded_chars < 600
    assert (unchanged.n_tokens, unchanged.encoded_chars) == (
        count_whole("<|endoftext|>"),
        0,
    )


def test_handles_edge_case_rows_invalid_edits_and_column_collisions(
    cluttered, vocabulary, count_whole
):
    trees = build_token_trees(cluttered(DOCS_SCHEMA, EDGE_CASE_ROWS), vocabulary)
    assert [row.n_tokens for row in trees.collect()] == [
        count_whole(text) for _, text in EDGE_CASE_ROWS
    ]
    duplicate_edits = [(905, 0, 0, "new ")] * 500
    edits = [
        (901, 7, None, "b"),
        (901, 7, 2, "a"),
        (903, -5, 99, None),
        (904, None, 9, "x"),
        (None, 0, 9, "x"),
    ]
    edits_df = cluttered(EDITS_SCHEMA, [*edits, *duplicate_edits, (77, 0, 1, "x")])
    revised_trees = apply_edits(trees, edits_df, vocabulary)
    assert rows(
        token_counts.build_revised_trees(
            cluttered(DOCS_SCHEMA, EDGE_CASE_ROWS), edits_df, vocabulary
        )
    ) == rows(revised_trees)
    changed_texts = {901: "ab", 903: "", 905: f"new {generate_text(905, 40)}"}
    expected_texts = sorted(
        changed_texts.get(doc_id, text) for doc_id, text in EDGE_CASE_ROWS
    )
    assert rows(revised_trees.select("text", "n_tokens")) == [
        (text, count_whole(text)) for text in expected_texts
    ]


def test_job_plan_has_single_map_in_arrow(frame, count_whole, capsys):
    counts = revision_token_counts(
        frame(DOCS_SCHEMA, [(1, "one two")]), frame(EDITS_SCHEMA, [(1, 3, 3, " and")])
    )
    counts.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert rows(counts) == [
        (1, count_whole("one two"), count_whole("one and two"), 11, 11)
    ]


def test_handles_empty_input(frame, vocabulary):
    assert (
        rows(
            apply_edits(
                build_token_trees(frame(DOCS_SCHEMA, []), vocabulary),
                frame(EDITS_SCHEMA, []),
                vocabulary,
            )
        )
        == []
    )
