"""Evaluate the retrieval quality and search cost of a stored collection against a table of questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    avg,
    broadcast,
    col,
    collect_list,
    explode,
    first,
    flatten,
    least,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
)

from datalathe.functions.text import strip_whitespace
from datalathe.operators.joins import FINGERPRINT_COLUMNS, join_lookup, with_fingerprint
from datalathe.operators.neighbours import scan_nearest
from datalathe.operators.retrieval import Encoder, hashed_encoder
from datalathe.operators.splits import bounded_sample
from datalathe.plans.retrieval.jobs import (
    HITS_PER_QUESTION,
    SEARCH_RECALL,
    encode_questions,
    build_scratch_index,
    open_collection,
)
from datalathe.runtime import checkpoint, new_scratch_path, create_local_df, spread
from datalathe.sources.readers import read_table
from datalathe.sources.writers import write_csv

# This sample size keeps the standard error of the recall estimate at or below 0.005.
RECALL_SAMPLE_SIZE = 10_000
_ROUNDING_TOLERANCE = 1e-9


def count_source_passage_ranks(hits: DataFrame, passages: DataFrame) -> dict[int, int]:
    """Count questions by the rank of their first hit from the source passage, matching on content rather than id."""
    context_hashes = passages.select("qa_id", sha2("context", 256))
    retrieved = join_lookup(
        hits.select("query_id", "place", "neighbor_id.qa_id"),
        context_hashes.toDF("qa_id", "context"),
        ["qa_id"],
    )
    source_hits = retrieved.join(
        context_hashes.toDF("query_id", "context"), ["query_id", "context"]
    )
    return dict(
        source_hits.groupBy("query_id")
        .agg(F.min("place").alias("place"))
        .groupBy("place")
        .count()
        .collect()
    )


def compute_recall_at_k(
    hits: DataFrame, query_sample: DataFrame, chunks: DataFrame, k: int
) -> dict[int, float]:
    """Compute recall at each cutoff from 1 to ``k`` against brute-force search, over a sample of the queries."""
    # Scan duplicate vectors only once, then repeat each distance so that every duplicate occupies a rank.
    duplicate_count = struct(
        least(F.count("*"), lit(k)).cast("int").alias("copies")
    ).alias("neighbor_id")
    unique_vectors = (
        with_fingerprint(chunks, "vector")
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(duplicate_count, first("vector").alias("vector"))
    )
    distances = flatten(
        collect_list(array_repeat("distance", col("neighbor_id.copies")))
    )
    ground_truth = (
        scan_nearest(query_sample, unique_vectors, k)
        .groupBy("query_id")
        .agg(sort_array(distances).alias("nearest"))
    )
    hits_at_k = hits.join(broadcast(ground_truth), "query_id").withColumn(
        "k", explode(sequence("place", lit(k)))
    )
    is_true_neighbour = (
        col("distance")
        <= array_max(F.slice("nearest", 1, col("k"))) + _ROUNDING_TOLERANCE
    )
    return dict(
        hits_at_k.groupBy("k").agg(avg(is_true_neighbour.cast("int"))).collect()
    )


def evaluate_collection(
    spark: SparkSession,
    data_dir: str,
    collection_dir: str,
    output_dir: str | None = None,
    recall: float = SEARCH_RECALL,
    cells: int | None = None,
    recall_questions: int = RECALL_SAMPLE_SIZE,
    encoder: Encoder = hashed_encoder,
) -> DataFrame:
    """Report top-1 and top-2 metrics for a stored collection, using the same search as question answering.

    ``hit_rate`` is the fraction of questions that retrieve their source passage, ``index_recall`` the fraction of
    hits that are true nearest neighbours, and ``compared_share`` the fraction of all question-chunk pairs that the
    search scored. Rows without a question or a context are skipped. Only recall is estimated, from a sample of
    ``recall_questions`` questions.
    """
    collection = open_collection(spark, collection_dir)
    passages = spread(read_table(spark, data_dir, "qa_passages"))
    chunks = collection.members()
    queries = encode_questions(
        passages.filter(strip_whitespace("context") != ""), collection, encoder
    )
    hits = checkpoint(collection.search(queries, HITS_PER_QUESTION, recall, cells))
    n_questions = queries.count()
    n_chunks = chunks.count()

    rank_counts = count_source_passage_ranks(hits, passages)
    query_sample = bounded_sample(queries, "query_id", recall_questions, n_questions)
    recall_at_k = compute_recall_at_k(hits, query_sample, chunks, HITS_PER_QUESTION)
    compared_share = (
        hits.filter(col("place") == 1).agg(avg(col("compared") / n_chunks)).first()[0]
    )
    counts = (n_questions, passages.count() - n_questions, n_chunks)
    rows = []
    for k in range(1, HITS_PER_QUESTION + 1):
        n_matched = sum(count for rank, count in rank_counts.items() if rank <= k)
        rows.append(
            (
                k,
                *counts,
                n_matched / n_questions if n_questions else None,
                recall_at_k.get(k),
                compared_share,
            )
        )
    schema = (
        "k int, n_questions bigint, n_skipped bigint, n_chunks bigint, hit_rate double, index_recall double, "
        "compared_share double"
    )
    report = create_local_df(spark, rows, schema)
    write_csv(
        report, output_dir or new_scratch_path(spark, "retrieval-evaluation"), ["k"]
    )
    return report


def rag_retrieval_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a scratch index of the passages in ``data_dir`` and evaluate retrieval on their questions."""
    return evaluate_collection(
        spark, data_dir, build_scratch_index(spark, data_dir), output_dir
    )
