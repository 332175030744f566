import numpy as np
import pytest
from pyspark.sql.functions import get, reverse

from datalathe.operators import cells
from datalathe.operators.retrieval import hashed_encoder, model_encoder
from datalathe.plans.retrieval import evaluation, jobs
from datalathe.sources.writers import read_published
from tests import brute_force
from tests.helpers import to_matrix, read_input, read_report, rows, write_input

# Synthetic passages and questions.
PASSAGES = [
    (
        1,
        "Harbour",
        "Boats rest at night. The ferry leaves at dawn.",
        "When does the ferry leave?",
    ),
    (
        2,
        "Orchard",
        "Pears ripen in autumn. Bees visit in spring.",
        "When do pears ripen?",
    ),
    (3, None, "Boats rest at night. The ferry leaves at dawn.", "\xa0 "),
    (4, "Attic", None, None),
]


@pytest.fixture(scope="module")
def index(spark, data_dir, tmp_path_factory):
    index_dir = str(tmp_path_factory.mktemp("collection"))
    return (
        jobs.rag_index_build(spark, data_dir, index_dir)
        .toPandas()
        .set_index(["qa_id", "chunk_no"]),
        index_dir,
    )


def test_index_contains_exactly_the_passage_chunks(spark, data_dir, index):
    passages = read_input(data_dir, "qa_passages").dropna(subset="context")
    chunks = passages.set_index("qa_id").context.map(brute_force.chunks)
    expected = {
        (qa_id, chunk_no): text
        for qa_id, texts in chunks.items()
        for chunk_no, text in enumerate(texts)
    }
    assert {
        row[:2]: row[2] for row in jobs.rag_chunk_documents(spark, data_dir).collect()
    } == expected
    assert index[0].chunk_text.to_dict() == expected

    chunks_with_tokens = index[0][index[0].chunk_text.str.contains(r"[^\W_]")]
    np.testing.assert_allclose(
        np.linalg.norm(to_matrix(chunks_with_tokens.embedding), axis=1), 1, rtol=1e-6
    )
    long_chunks = chunks_with_tokens[
        chunks_with_tokens.chunk_text.str.len() > 100
    ].drop_duplicates("chunk_text")
    assert (
        long_chunks.embedding.map(np.ndarray.tobytes).duplicated(keep=False).mean()
        < 0.05
    )


def test_retrieval_returns_nearest_chunks_and_meets_minimum_hit_rate(
    spark, data_dir, index
):
    chunks = index[0]
    passages = read_input(data_dir, "qa_passages").set_index("qa_id")
    results = hashed_encoder(
        jobs.search_collection(spark, data_dir, index[1]), "question"
    ).toPandas()
    assert sorted(results.qa_id) == sorted(
        passages.index[passages.question.str.strip().str.len() > 0]
    )
    queries = to_matrix(results.embedding)
    corpus = to_matrix(chunks.embedding)
    sq_distances = (
        np.square(queries).sum(axis=1)[:, None]
        - 2 * queries @ corpus.T
        + np.square(corpus).sum(axis=1)
    )
    np.testing.assert_allclose(
        to_matrix(results.distances), np.sort(sq_distances)[:, :2], atol=1e-9
    )
    top_hit_contexts = passages.context[results.hit_qa_ids.str[0]].to_numpy()
    assert (
        np.mean(top_hit_contexts == passages.context[results.qa_id].to_numpy()) >= 0.5
    )

    row = results.iloc[0]
    texts = [
        chunks.chunk_text[hit]
        for hit in zip(row.hit_qa_ids, row.hit_chunk_nos, strict=True)
    ]
    assert row.prompt.endswith(
        "\n".join(["context:", *texts, "", f"Question: {row.question}", "Answer:"])
    )


def test_overlapping_and_repeated_loads_do_not_duplicate_chunks(spark, tmp_path):
    input_dir = write_input(tmp_path, "qa_passages", PASSAGES)
    for _ in range(2):
        index_df = jobs.rag_index_append(spark, input_dir, str(tmp_path / "collection"))
    assert rows(index_df.select("qa_id", "load_no", "dimensions")) == [
        (1, 1, 384),
        (2, 2, 384),
        (3, 2, 384),
    ]

    def mismatched_encoder(df, text_col):
        return hashed_encoder(df, text_col).withColumn(
            "embedding", reverse("embedding")
        )

    with pytest.raises(RuntimeError, match="encoder does not match"):
        jobs.rag_index_build(
            spark, input_dir, str(tmp_path / "collection"), mismatched_encoder
        )


def test_answers_use_custom_model_or_extractive_default(spark, tmp_path):
    input_dir = write_input(tmp_path, "qa_passages", PASSAGES)
    extractive_df = jobs.rag_answer_questions(spark, input_dir).select(
        "qa_id", "answer"
    )
    assert rows(extractive_df) == [
        (1, "The ferry leaves at dawn."),
        (2, "Pears ripen in autumn."),
    ]
    assert rows(
        jobs.rag_retrieve_prompts(spark, input_dir).select("qa_id", "hit_qa_ids")
    )[0] == (1, [1, 3])

    def load_echo_model():
        return lambda prompts: [prompt[-7:] for prompt in prompts]

    jobs.rag_index_build(spark, input_dir, f"{input_dir}/collection")
    echoed_df = jobs.answer_from_collection(
        spark, input_dir, f"{input_dir}/collection", language_model=load_echo_model
    )
    assert rows(echoed_df.select("answer")) == [("Answer:",)] * 2


def load_dense_model():
    """Return a fake sentence embedding model that sums a seeded random vector per word and normalises the result."""

    def embed(text):
        total = sum(
            np.random.default_rng(list(word.encode())).normal(size=384)
            for word in text.lower().split()
        )
        return (total / np.linalg.norm(total)).tolist()

    return lambda texts: list(map(embed, texts))


@pytest.mark.parametrize(
    "encoder",
    [hashed_encoder, model_encoder(load_dense_model)],
    ids=["sparse", "dense"],
)
def test_retrieval_finds_appended_chunks_without_refitting_index(
    spark, tmp_path, monkeypatch, encoder
):
    distractors = [
        (n, "Filler", f"Nothing of note, number {n}.", None) for n in range(10, 30)
    ]
    input_dir = write_input(tmp_path, "qa_passages", distractors)
    index_dir = str(tmp_path / "collection")
    jobs.rag_index_build(spark, input_dir, index_dir, encoder)
    monkeypatch.delattr(cells, "_fit_centres")
    jobs.rag_index_build(
        spark,
        write_input(tmp_path, "qa_passages", PASSAGES, "later"),
        index_dir,
        encoder,
    )
    results_df = jobs.search_collection(
        spark, input_dir, index_dir, recall=1.0, encoder=encoder
    )
    assert rows(results_df.select("qa_id", get("hit_qa_ids", 0))) == [(1, 1), (2, 2)]
    report = evaluation.evaluate_collection(
        spark, input_dir, index_dir, cells=1, encoder=encoder
    ).collect()
    assert [row[:4] for row in report] == [
        (1, 2, 22, 23),
        (2, 2, 22, 23),
    ] and 2 / 23 <= report[0].compared_share < 1
    assert len(list(tmp_path.glob("collection/index/*/segments"))) == (
        encoder is hashed_encoder
    )


def test_evaluation_reports_hit_rate_and_scores_under_half_of_pairs(
    spark, data_dir, index, tmp_path
):
    passages = read_input(data_dir, "qa_passages").set_index("qa_id")
    results = jobs.search_collection(spark, data_dir, index[1]).toPandas()
    results = results[results.qa_id.isin(index[0].index.get_level_values("qa_id"))]
    is_hit = np.array(
        [
            passages.context[row.hit_qa_ids] == passages.context[row.qa_id]
            for row in results.itertuples()
        ]
    )
    report = evaluation.evaluate_collection(
        spark, data_dir, index[1], str(tmp_path)
    ).collect()
    counts = len(results), len(passages) - len(results), len(index[0])
    assert [row[:-1] for row in report] == [
        (k, *counts, is_hit[:, :k].any(axis=1).mean(), 1.0) for k in (1, 2)
    ]
    assert (
        0 < report[0].compared_share == report[1].compared_share < 0.5
        and len(read_report(tmp_path)) == 2
    )


def test_recall_at_k_penalises_hits_outside_exact_top_k(frame):
    corpus_df = frame(
        "neighbor_id long, vector array<double>", [(n, [float(n)]) for n in range(4)]
    )
    queries_df = frame("query_id long, vector array<double>", [(1, [0.0]), (2, [3.0])])
    hits_df = frame(
        "query_id long, place int, distance double",
        [(1, 1, 0.0), (1, 2, 1.0), (2, 1, 1.0), (2, 2, 9.0)],
    )
    assert evaluation.compute_recall_at_k(hits_df, queries_df, corpus_df, 2) == {
        1: 0.5,
        2: 0.75,
    }


@pytest.mark.parametrize(("first", "n_chunks"), [(2, 1), (3, 0)])
def test_metrics_are_null_without_evaluable_questions(spark, tmp_path, first, n_chunks):
    report_df = evaluation.rag_retrieval_evaluation(
        spark, write_input(tmp_path, "qa_passages", PASSAGES[first:])
    )
    assert rows(report_df) == [
        (k, 0, 4 - first, n_chunks, None, None, None) for k in (1, 2)
    ]


def test_passages_are_ingested_losslessly_and_can_be_indexed(spark, tmp_path):
    # The second file intentionally contains invalid records.
    (tmp_path / "a.csv").write_bytes(
        b'qa_id,title,context,question\n1," a\\","x\r\n\n""y"",\r",""\n2,,,\n'
    )
    (tmp_path / "b.csv").write_bytes(
        b'question,context,title,qa_id\nNULL,"z\n",t,3\nq,"c\nd",t,\nq,c,t,x7\nshort\n'
    )
    df = jobs.ingest_passage_files(
        spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")], f"{tmp_path}/corpus"
    )
    assert rows(df) == [
        (1, " a\\", 'x\r\n\n"y",\r', None),
        (2, None, None, None),
        (3, "t", "z\n", "NULL"),
    ]
    reasons = rows(
        read_published(spark, f"{tmp_path}/corpus/quarantine").select("reason")
    )
    assert reasons == [("malformed_row",), ("missing_key",), ("unreadable_qa_id",)]
    assert rows(jobs.rag_index_build(spark, f"{tmp_path}/corpus").select("qa_id")) == [
        (1,),
        (3,),
    ]


@pytest.mark.parametrize(
    "job", [jobs.search_collection, evaluation.evaluate_collection]
)
def test_retrieval_raises_when_collection_is_missing(spark, data_dir, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="build the index first"):
        job(spark, data_dir, str(tmp_path))


def test_recall_at_k_scans_duplicate_vectors_once_but_counts_them_at_each_rank(
    frame, monkeypatch
):
    row_counts = []
    original_scan_nearest = evaluation.scan_nearest

    def spy_scan_nearest(sample_df, candidates_df, k):
        row_counts.append(candidates_df.count())
        return original_scan_nearest(sample_df, candidates_df, k)

    monkeypatch.setattr(evaluation, "scan_nearest", spy_scan_nearest)
    corpus_df = frame(
        "neighbor_id long, vector array<float>", list(enumerate([[1.0]] * 5 + [[2.0]]))
    )
    queries_df = frame("query_id long, vector array<float>", [(0, [0.0]), (1, [2.0])])
    hits_df = frame(
        "query_id long, place int, distance double",
        [(0, 1, 1.0), (0, 2, 4.0), (1, 1, 0.0), (1, 2, 1.0)],
    )
    assert evaluation.compute_recall_at_k(hits_df, queries_df, corpus_df, 2) == {
        1: 1.0,
        2: 0.75,
    } and row_counts == [2]
