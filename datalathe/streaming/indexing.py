"""Incrementally update a vector collection as passages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from datalathe.operators.retrieval import Encoder, hashed_encoder
from datalathe.plans.retrieval.jobs import index_passages, open_collection
from datalathe.runtime import new_scratch_path, get_shuffle_partitions
from datalathe.streaming.runner import CATCH_UP, Pace, read_stream, run_stream


def stream_rag_indexing(
    spark: SparkSession,
    data_dir: str,
    collection_dir: str | None = None,
    pace: Pace = CATCH_UP,
    encoder: Encoder = hashed_encoder,
) -> DataFrame:
    """Chunk, embed and store incoming passages. Redelivered or replayed passages are skipped."""
    folder = collection_dir or new_scratch_path(spark, "collection")
    collection = open_collection(spark, folder)

    def process_batch(batch: DataFrame, _: str) -> None:
        index_passages(
            batch.dropDuplicates(["qa_id"]).repartition(
                get_shuffle_partitions(batch), "qa_id"
            ),
            collection,
            encoder,
        )

    run_stream(
        read_stream(spark, data_dir, "qa_passages", pace).select("qa_id", "context"),
        process_batch,
        folder,
        pace,
    )
    return collection.table.read().drop("load_no")
