import numpy as np
import pytest

from datalathe.operators.postings import InvertedIndex, build_index, search_postings
from datalathe.runtime import checkpoint
from tests.helpers import rows


def table(frame, id_column, vectors):
    return frame(
        f"{id_column} long, vector array<float>",
        list(enumerate(np.asarray(vectors, float).tolist())),
    )


def search(frame, queries, corpus, k):
    index = InvertedIndex(
        *map(checkpoint, build_index(table(frame, "neighbor_id", corpus)))
    )
    return search_postings(table(frame, "query_id", queries), index, k)


def generate_term_matrix(rng, n_docs: int, max_terms: int) -> np.ndarray:
    """Return a boolean matrix over 256 terms with skewed frequencies and up to about `max_terms` terms per document."""
    return rng.random((n_docs, 256)) < rng.uniform(
        0.3, 1, (n_docs, 1)
    ) * max_terms / 3.3 / np.arange(10, 266)


def l2_normalize_rows(term_matrix: np.ndarray) -> np.ndarray:
    return (
        (term_matrix / np.sqrt(np.maximum(term_matrix.sum(axis=1, keepdims=True), 1)))
        .astype(np.float32)
        .astype(float)
    )


def test_search_matches_brute_force_with_signed_weights_ties_zero_vectors_and_duplicates(
    frame, any_size
):
    rng = np.random.default_rng(0)
    queries, corpus = (
        rng.integers(-2, 4, (n, 24)) * (rng.random((n, 24)) < 0.3) for n in (120, 600)
    )
    corpus[::3], corpus[100], queries[0], queries[1], queries[60:] = (
        corpus[0],
        0,
        0,
        1,
        corpus[:60],
    )
    sq_distances = np.square(queries[:, None] - corpus).sum(axis=2)
    nearest = sq_distances.argsort(axis=1, kind="stable")[:, :3]
    expected = [
        (query, rank + 1, neighbour, sq_distances[query, neighbour])
        for (query, rank), neighbour in np.ndenumerate(nearest)
    ]
    actual = rows(search(frame, queries, corpus, 3))
    assert [row[:4] for row in actual] == expected and all(
        3 <= row[4] <= 600 for row in actual
    )


def test_bounds_prune_most_pairs_without_losing_recall(frame):
    rng = np.random.default_rng(0)
    term_matrix = generate_term_matrix(rng, 4000, 60)
    queries = l2_normalize_rows(
        term_matrix[:300] & (rng.random((300, 256)) < 0.3)
        | generate_term_matrix(rng, 300, 5)
    )
    corpus = l2_normalize_rows(term_matrix)
    actual = (
        search(frame, queries, corpus, 2).toPandas().sort_values(["query_id", "place"])
    )
    sq_distances = (
        np.square(queries).sum(axis=1)[:, None]
        - 2 * queries @ corpus.T
        + np.square(corpus).sum(axis=1)
    )
    np.testing.assert_allclose(
        actual.distance, np.sort(sq_distances)[:, :2].ravel(), atol=1e-12
    )
    np.testing.assert_allclose(
        actual.distance, sq_distances[actual.query_id, actual.neighbor_id], atol=1e-12
    )
    assert actual.compared.mean() / len(corpus) < 0.2


@pytest.mark.parametrize(
    ("corpus", "expected"), [([], []), ([[3, 4]], [(0, 1, 0, 25.0, 1)])]
)
def test_search_handles_corpus_smaller_than_k(frame, corpus, expected):
    assert rows(search(frame, [[0, 0]], corpus, 2)) == expected


def test_term_overlap_filter_prunes_most_candidate_pairs(frame):
    rng = np.random.default_rng(1)
    term_matrix = generate_term_matrix(rng, 6000, 60)
    queries = l2_normalize_rows(
        term_matrix[:200] & (rng.random((200, 256)) < 0.3)
        | generate_term_matrix(rng, 200, 5)
    )
    assert (
        search(frame, queries, l2_normalize_rows(term_matrix), 2)
        .toPandas()
        .compared.mean()
        / len(term_matrix)
        < 0.02
    )


def test_vectors_in_same_band_share_segment_regardless_of_partitioning(
    frame, as_if_large
):
    index = build_index(table(frame, "neighbor_id", np.eye(60)).repartition(4))
    assert rows(index.segments.selectExpr("size(entries)")) == [(60,)]
