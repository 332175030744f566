import hashlib

import pytest
from pyspark.sql.functions import col, length, lit, lower, size, xxhash64

from datalathe.llm import exact_dedup
from datalathe.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import rows, values
from tests.llm.corpus import DOCS_SCHEMA, LONG_TEXT, EDGE_CASE_ROWS


@pytest.mark.parametrize("digest", [xxhash64, length], ids=["hash", "colliding"])
@pytest.mark.parametrize("salted_digests", [100_000, 4])
def test_groups_by_content_regardless_of_hash_collisions_and_salting(
    frame, monkeypatch, digest, salted_digests
):
    monkeypatch.setattr(exact_dedup, "MAX_SALTED_DIGESTS", salted_digests)
    texts = ["hot" if n % 3 == 0 else f"{n % 40:03d}" for n in range(300)] + [
        "Hot",
        "hot ",
        "one",
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        member_ids = [
            other_id for other_id, other_text in enumerate(texts) if other_text == text
        ]
        expected.append(
            (
                doc_id,
                member_ids[-1],
                len(member_ids),
                doc_id == member_ids[-1],
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    docs = frame(DOCS_SCHEMA, list(enumerate(texts))).repartition(5)
    assert rows(find_exact_duplicates(docs, digest=digest)) == expected
    assert rows(drop_exact_duplicates(docs, digest=digest)) == [
        (row[0], texts[row[0]]) for row in expected if row[3]
    ]


def dedup_with_salted_group_sizes(docs, monkeypatch):
    """Return the result of ``find_exact_duplicates`` and the row count of each salted group."""
    checkpointed_dfs = []
    original_checkpoint = exact_dedup.checkpoint
    monkeypatch.setattr(
        exact_dedup,
        "checkpoint",
        lambda df: checkpointed_dfs.append(original_checkpoint(df))
        or checkpointed_dfs[-1],
    )
    return find_exact_duplicates(docs), values(checkpointed_dfs[-1], size("members"))


@pytest.mark.parametrize("doc_id", [7, None])
def test_salting_splits_hot_key_across_groups(spark, monkeypatch, doc_id):
    docs = spark.range(0, 4000, 1, 20).select(
        lit(doc_id).cast("long").alias("doc_id"), lit("hot").alias("text")
    )
    result, group_sizes = dedup_with_salted_group_sizes(docs, monkeypatch)
    assert sum(group_sizes) == 4000 and max(group_sizes) <= 800
    counts = result.groupBy("keep_id", "group_size", "kept").count()
    assert rows(counts) == [(doc_id, 4000, False, 3999), (doc_id, 4000, True, 1)]


def test_duplicates_within_partition_are_combined_before_shuffle(spark, monkeypatch):
    docs = spark.range(0, 10_000, 1, 1).select(
        col("id").alias("doc_id"), lit("hot").alias("text")
    )
    result, group_sizes = dedup_with_salted_group_sizes(docs, monkeypatch)
    assert 1 < len(group_sizes) <= 16 and values(result.filter("kept"), "doc_id") == [
        9999
    ]


def test_handles_edge_cases_and_column_collisions(cluttered):
    docs = cluttered(
        DOCS_SCHEMA,
        [*EDGE_CASE_ROWS, (1, LONG_TEXT), (2, LONG_TEXT + "."), (None, LONG_TEXT)],
    )
    assert rows(find_exact_duplicates(docs).drop("text_sha256")) == [
        *[(None, None, 1, True)] * 2,
        (None, 904, 3, False),
        (1, 904, 3, False),
        (2, 2, 1, True),
        (901, 902, 2, False),
        (902, 902, 2, True),
        (903, 903, 1, True),
        (904, 904, 3, True),
        (905, 905, 2, False),
        (905, 905, 2, True),
    ]
    deduplicated_docs = drop_exact_duplicates(docs)
    assert deduplicated_docs.dtypes == docs.dtypes
    assert rows(deduplicated_docs.select("doc_id", "content")) == [
        (n, "extra") for n in (None, None, 2, 902, 903, 904, 905)
    ]


def test_preserves_null_text_and_supports_normalisation(frame):
    docs = frame(DOCS_SCHEMA, [(1, ""), (2, None), (3, "A"), (4, "a")])
    assert rows(drop_exact_duplicates(docs)) == [(2, None), (3, "A"), (4, "a")]
    assert rows(find_exact_duplicates(docs, normalise=lower).select("keep_id")) == [
        (2,),
        (2,),
        (4,),
        (4,),
    ]


def test_handles_empty_input(frame):
    assert rows(find_exact_duplicates(frame(DOCS_SCHEMA, []))) == []
