"""Test the jobs on the sample tables, and the pipeline on a corpus with rows for every stage to remove."""

import zlib
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from datalathe.llm import jobs, sql
from datalathe.llm.tables import SCHEMAS
from datalathe.sources.writers import read_published
from tests.compare import assert_matches_sql
from tests.helpers import read_input, values
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, replace_words


def in_fold(doc_ids, num_folds: int, fold: int) -> list[bool]:
    return [zlib.crc32(str(doc_id).encode()) % num_folds == fold for doc_id in doc_ids]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.archive_pages, sql.ARCHIVED_PAGES),
        (jobs.exact_duplicate_groups, sql.EXACT_DUPLICATE_GROUPS),
    ],
    ids=["archives", "exact duplicates"],
)
def test_jobs_match_reference_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


def test_flags_documents_containing_benchmark_items(spark, data_dir):
    docs = read_input(data_dir, "documents")
    items = read_input(data_dir, "benchmark").text.str.lower()
    expected = docs.doc_id[
        [
            any(item in text for item in items)
            for text in docs.text.fillna("").str.lower()
        ]
    ]
    assert (
        sorted(values(jobs.benchmark_leaks(spark, data_dir).where("contaminated")))
        == sorted(expected)
        != []
    )


def test_language_id_accuracy_on_held_out_set(spark, data_dir):
    predictions = (
        jobs.document_languages(spark, data_dir)
        .toPandas()
        .merge(read_input(data_dir, "documents"))
    )
    assert predictions.held_out.tolist() == in_fold(predictions.doc_id, 5, 0)
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.95


def test_toxicity_recall_and_false_positive_rate_on_held_out_set(spark, data_dir):
    data_dir = str(Path(data_dir).with_name("sf0.1"))
    predictions = (
        jobs.document_toxicity(spark, data_dir)
        .toPandas()
        .merge(read_input(data_dir, "labels"))
    )
    assert (
        predictions.held_out.tolist() == in_fold(predictions.doc_id, 4, 2)
        and (predictions.predicted == (predictions.score >= 0.3)).all()
    )
    positive_rate_by_label = (
        predictions[predictions.held_out].groupby("toxic").predicted.mean()
    )
    assert positive_rate_by_label[1] >= 0.9 and positive_rate_by_label[0] <= 0.01


def test_quality_accuracy_on_held_out_set(spark, data_dir):
    predictions = (
        jobs.document_quality(spark, data_dir)
        .toPandas()
        .merge(read_input(data_dir, "labels"))
    )
    assert (predictions.selected == predictions.quality)[
        predictions.held_out
    ].mean() >= 0.9


def test_source_mix_allocates_full_word_budget(spark, data_dir):
    plan = jobs.source_mix(spark, data_dir).toPandas()
    sources = plan.groupby("source").agg(
        target=("target", "first"), taken=("taken", "sum"), longest=("size", "max")
    )
    assert (
        sources.target.sum() == pytest.approx(plan["size"].sum())
        and (plan.taken <= 3 * plan["size"]).all()
    )
    assert ((sources.taken - sources.target).abs() <= sources.longest / 2 + 1).all()


@pytest.fixture
def corpus_dir(frame, tmp_path):
    frame(SCHEMAS["benchmark"], [(1, generate_text(77, 20))]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(spark, frame, corpus_dir):
    clean_rows = [
        (n, generate_text(n, 100, lang), lang, source)
        for n, (lang, source) in enumerate([("ka", "a"), ("sch", "b")] * 7)
    ]
    bad_texts = [
        None,
        "123 456",
        clean_rows[0][1],
        replace_words(clean_rows[2][1], [50]),
        f"{generate_text(50, 80)} {generate_text(77, 20)}",
    ]
    docs = [(*row, 0) for row in clean_rows] + [
        (20 + n, text, "ka", "a", 0) for n, text in enumerate(bad_texts)
    ]
    frame(SCHEMAS["documents"], docs).write.parquet(f"{corpus_dir}/documents.parquet")
    mixed_docs = corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/out")

    remaining_ids = {row[0] for row in docs}
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [{20, 21}, {0}, {23}, {24}], strict=False
    ):
        stage_output = read_published(spark, f"{corpus_dir}/out/{name}")
        remaining_ids -= removed_ids
        assert (
            sorted(values(stage_output)) == sorted(remaining_ids)
            and stage_output.columns == mixed_docs.columns[:-1]
        )
    assert set(values(mixed_docs)) <= remaining_ids and Counter(
        values(mixed_docs, "source")
    ) == {"a": 10, "b": 4}


EDGE_CASE_OUTPUT_COUNTS = {
    "language_id": 5,
    "exact_dedup": 6,
    "near_dedup": 6,
    "decontamination": 8,
    "source_mixing": 6,
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, cluttered, corpus_dir, name, stage
):
    docs = cluttered(
        SCHEMAS["documents"],
        [(n, text, "ka" if n else None, None, None) for n, text in EDGE_CASE_ROWS],
    )
    stage_output = stage(spark, docs, corpus_dir)
    assert (
        stage_output.columns[: len(docs.columns)] == docs.columns
        and len(stage_output.collect()) == EDGE_CASE_OUTPUT_COUNTS[name]
    )
    assert stage(spark, cluttered(SCHEMAS["documents"], []), corpus_dir).collect() == []
