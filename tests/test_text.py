import json

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from datalathe.models import ngram
from datalathe.operators import retrieval, routing, sequences
from tests import brute_force
from tests.helpers import rows, values

LINES = [(20, "b a, C a"), (10, "c b"), (30, None), (40, "solo")]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "a",
                "word",
                "é😀",
                "x" * 19,
                "y" * 45,
                " ",
                "  ",
                "\n",
                "\n\n",
                "\r",
                "\xa0",
            ]
        )
    )
)
def test_split_text_matches_brute_force(parts):
    assert retrieval.split_text("".join(parts), 20, 6) == brute_force.chunks(
        "".join(parts), 20, 6
    )


def test_chunk_documents_skips_null_and_blank_text(frame):
    documents_df = frame(
        "id int, text string",
        [(1, None), (2, " \n "), (3, "one two three"), (4, "one two three")],
    )
    chunks = rows(
        retrieval.chunk_documents(documents_df, "id", "text", size=10, overlap=4)
    )
    assert chunks == [
        (3, 0, "one two"),
        (3, 1, "two three"),
        (4, 0, "one two"),
        (4, 1, "two three"),
    ]


def test_hashed_embeddings_have_unit_norm_unless_text_has_no_tokens(frame):
    texts = ["Red fox runs", "red FOX runs!", "grey owl", "7", "?! 😀", None]
    vectors = np.array(
        values(
            retrieval.hashed_encoder(frame("text string", texts), "text"), "embedding"
        )
    )
    np.testing.assert_allclose(
        np.linalg.norm(vectors, axis=1), [1, 1, 1, 1, 0, 0], rtol=1e-6
    )
    assert (
        vectors.shape[1] == 384
        and (vectors[0] == vectors[1]).all()
        and vectors[0] @ vectors[2] < 0.5
    )


def test_model_encoder_uses_custom_model(frame):
    encoder = retrieval.model_encoder(
        lambda: lambda texts: np.array([[len(text), 1] for text in texts], np.float32)
    )
    assert values(encoder(frame("text string", ["abc", ""]), "text"), "embedding") == [
        [3, 1],
        [0, 1],
    ]


def test_vocabulary_ids_are_ordered_by_frequency_then_first_occurrence(frame, any_size):
    lines_df = frame("line_no long, text string", LINES)
    vocabulary_df = sequences.build_vocabulary(lines_df, "text", "line_no")
    assert rows(vocabulary_df) == [
        ("a", 3, 2),
        ("b", 2, 2),
        ("c", 1, 2),
        ("solo", 4, 1),
    ]
    encoded_df = sequences.encode_lines(
        frame("id int, x string", [(1, "A new c"), (2, None)]), "id", "x", vocabulary_df
    )
    assert rows(encoded_df) == [(1, [3, 1], 1), (2, [], 0)]
    assert rows(
        sequences.decode_lines(encoded_df, "id", "word_ids", vocabulary_df)
    ) == [(1, "a c"), (2, "")]


def test_next_word_examples_are_left_padded_or_left_truncated(frame):
    encoded_df = frame("ids array<long>", [[5, 6, 7, 8], [9], []])
    padded_examples = rows(sequences.next_word_examples(encoded_df, "ids"))
    assert padded_examples == [(2, [0, 0, 5], 6), (3, [0, 5, 6], 7), (4, [5, 6, 7], 8)]
    assert rows(sequences.next_word_examples(encoded_df, "ids", max_len=3))[-1] == (
        4,
        [6, 7],
        8,
    )


def test_generate_text_matches_stepwise_greedy_decoding(frame):
    model = ngram.fit_next_word(
        ngram.count_ngrams(frame("line_no long, text string", LINES), "text", "line_no")
    )
    best_word = dict(
        model.transitions.filter("is_best").select("context", "next_word").collect()
    )
    seeds_df = frame("seed string", ["b", "x y c b", "solo"])
    for seed, generated_text in ngram.generate_text(
        seeds_df, "seed", model, next_words=7
    ).collect():
        words = seed.split()
        for _ in range(7):
            words.append(
                next(
                    best_word[ctx]
                    for ctx in (" ".join(words[-2:]), words[-1], "")
                    if ctx in best_word
                )
            )
        assert generated_text == " ".join(words)


def test_generation_backs_off_to_shorter_contexts(frame, any_size):
    model = ngram.fit_next_word(
        ngram.count_ngrams(frame("line_no long, text string", LINES), "text", "line_no")
    )
    generated_df = ngram.generate_text(
        frame("seed string", ["A c", "unknown c", "solo"]), "seed", model, next_words=2
    )
    assert sorted(values(generated_df, "generated")) == [
        "A c a c",
        "solo c b",
        "unknown c b a",
    ]


@pytest.mark.parametrize(
    ("request_text", "kind", "result"),
    [
        # These requests are synthetic test data.
        ("\xa0CALCULATE 1/0 keywords\n", "calculation", "1/0 keywords"),
        ("calccalculateulate exit()", "calculation", "calculate exit()"),
        ('Keywords: the "Sea"!', "keywords", [":", '"sea"']),
        ("keywords", "keywords", []),
        ("", "general", routing.GENERAL_REPLY),
        (None, "error", routing.ERROR_REPLY),
    ],
)
def test_requests_are_routed_and_never_evaluated(frame, request_text, kind, result):
    routed_row = routing.route_requests(
        frame("text string", [request_text]), "text"
    ).first()
    assert routed_row.response_type == kind and json.loads(routed_row.response) == {
        "type": kind,
        "result": result,
    }


def test_tool_failure_returns_error_response(frame):
    route = routing.Route(
        "doubled",
        "double",
        lambda payload: payload.try_cast("int") * lit(2),
        column="number",
    )
    routed_df = routing.route_requests(
        frame("text string", ["double 21", "double trouble"]), "text", [route]
    )
    assert rows(routed_df.select("response_type", "number")) == [
        ("doubled", 42),
        ("error", None),
    ]
