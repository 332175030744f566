"""RAG jobs: index passages, retrieve the nearest chunks for each question, and generate answers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    size,
    sort_array,
    struct,
    when,
)

from datalathe.functions.columns import constant_array
from datalathe.functions.tensors import squared_distance
from datalathe.functions.text import strip_whitespace
from datalathe.operators import retrieval
from datalathe.operators.inference import ModelLoader, apply_model
from datalathe.operators.joins import join_lookup
from datalathe.operators.retrieval import Encoder, extractive_model, hashed_encoder
from datalathe.runtime import checkpoint, new_scratch_path, create_local_df, spread
from datalathe.sources.readers import (
    read_corpus,
    read_csv_leniently,
    read_table,
    resolve_table_path,
)
from datalathe.sources.schemas import SCHEMAS
from datalathe.sources.vectors import VectorCollection
from datalathe.sources.writers import publish, write_parquet

HITS_PER_QUESTION = 2
SEARCH_RECALL = 0.97
_SELF_DISTANCE_TOLERANCE = 1e-4


def open_collection(
    spark: SparkSession, path: str, dimensions: int = retrieval.DIMENSIONS
) -> VectorCollection:
    """Open the vector collection of passage chunks at ``path``. It is created on the first load."""
    return VectorCollection(spark, path, "qa_id", dimensions)


def _read_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_corpus(
            spark,
            resolve_table_path(spark, data_dir, "qa_passages"),
            "qa_id",
            "context",
        )
    )


def check_encoder(collection: VectorCollection, encoder: Encoder) -> None:
    """Re-encode one stored chunk and raise on a mismatch, since embeddings are not comparable across encoders."""
    stored_df = collection.table.read().select(
        "chunk_text", col("embedding").alias("stored")
    )
    sample_df = encoder(
        create_local_df(stored_df.sparkSession, stored_df.take(1), stored_df.schema),
        "chunk_text",
    )
    if not sample_df.filter(
        squared_distance("embedding", "stored") > _SELF_DISTANCE_TOLERANCE
    ).isEmpty():
        raise RuntimeError(
            "The encoder does not match the one that built the collection."
        )


def index_passages(
    passages_df: DataFrame,
    collection: VectorCollection,
    encoder: Encoder,
    load_no: int = 1,
) -> None:
    """Chunk passages, then embed, store and index only the chunks not already in the collection."""
    check_encoder(collection, encoder)
    new_chunks_df = collection.unseen(
        retrieval.chunk_documents(passages_df, "qa_id", "context"), passages_df
    )
    collection.append(encoder(new_chunks_df, "chunk_text"), load_no)
    collection.update_index()


def check_searchable(collection: VectorCollection, encoder: Encoder) -> None:
    """Run a brute-force search for one stored chunk's text and raise if no match is within tolerance."""
    vectors_df = collection.read_vectors()
    query_df = create_local_df(
        vectors_df.sparkSession, vectors_df.select("chunk_text").take(1), "text string"
    )
    for row in encoder(query_df, "text").take(1):
        min_distance = vectors_df.agg(
            F.min(squared_distance("embedding", constant_array(row.embedding, "float")))
        ).first()[0]
        if min_distance > _SELF_DISTANCE_TOLERANCE:
            raise RuntimeError("A test search did not find a chunk that is stored.")


def _filter_non_blank_questions(questions_df: DataFrame) -> DataFrame:
    return questions_df.select("qa_id", "question").filter(
        strip_whitespace("question") != ""
    )


def encode_questions(
    questions_df: DataFrame, collection: VectorCollection, encoder: Encoder
) -> DataFrame:
    """Encode non-blank ``(qa_id, question)`` rows as ``(query_id, vector)`` for searching the collection."""
    check_encoder(collection, encoder)
    return checkpoint(
        encoder(_filter_non_blank_questions(questions_df), "question")
        .select("qa_id", "embedding")
        .toDF("query_id", "vector")
    )


def retrieve_prompts(
    questions_df: DataFrame,
    collection: VectorCollection,
    encoder: Encoder = hashed_encoder,
    k: int = HITS_PER_QUESTION,
    recall: float = SEARCH_RECALL,
    cells: int | None = None,
) -> DataFrame:
    """Retrieve the ``k`` nearest chunks for each non-blank ``(qa_id, question)`` and build a prompt from them.

    Uses the existing index without updating it. See ``VectorCollection.search`` for ``recall`` and ``cells``.
    """
    vectors_df = collection.read_vectors().withColumn(
        "neighbor_id", struct(*collection.ids)
    )
    non_blank_df = _filter_non_blank_questions(questions_df)
    hits_df = checkpoint(
        collection.search(
            encode_questions(non_blank_df, collection, encoder), k, recall, cells
        )
    )

    chunks_df = vectors_df.select("neighbor_id", "chunk_text").join(
        hits_df.select("neighbor_id").distinct(), "neighbor_id"
    )
    hit_struct = struct(
        "place", "neighbor_id.qa_id", "neighbor_id.chunk_no", "distance", "chunk_text"
    )
    hits_by_question = join_lookup(hits_df, chunks_df, ["neighbor_id"]).groupBy(
        col("query_id").alias("qa_id")
    )
    ranked_df = hits_by_question.agg(sort_array(collect_list(hit_struct)).alias("hits"))
    hits_col = coalesce("hits", array().cast(ranked_df.schema["hits"].dataType))
    return non_blank_df.join(ranked_df, "qa_id", "left").select(
        "qa_id",
        "question",
        hits_col["qa_id"].alias("hit_qa_ids"),
        hits_col["chunk_no"].alias("hit_chunk_nos"),
        hits_col["distance"].alias("distances"),
        retrieval.build_prompts(hits_col["chunk_text"], "question").alias("prompt"),
    )


def answer_questions(prompts_df: DataFrame, language_model: ModelLoader) -> DataFrame:
    """Generate an ``answer`` for each row from ``retrieve_prompts``, keeping the source chunk IDs."""
    return prompts_df.withColumn(
        "answer", apply_model("prompt", language_model, "string")
    ).drop("prompt", "distances")


def ingest_passage_files(
    spark: SparkSession, paths: Sequence[str], corpus_dir: str
) -> DataFrame:
    """Ingest multiline CSV files of questions and passages into a data directory for indexing.

    Text is preserved exactly. Malformed records and records without an ID are quarantined
    with a reason. Returns the stored table.
    """
    records_df = checkpoint(
        read_csv_leniently(spark, paths, SCHEMAS["qa_passages"], multi_line=True)
    )
    reject_reason = coalesce(
        "problem", when(col("qa_id").isNull(), "missing_key")
    ).alias("reason")
    write_parquet(
        records_df.filter(reject_reason.isNotNull()).select("raw", reject_reason),
        f"{corpus_dir}/quarantine",
    )
    return publish(
        records_df.filter(reject_reason.isNull()).drop("problem", "raw"),
        f"{corpus_dir}/qa_passages",
    )


def rag_chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every passage into overlapping chunks of at most 500 characters."""
    return retrieval.chunk_documents(
        _read_passages(spark, data_dir), "qa_id", "context"
    )


def rag_index_build(
    spark: SparkSession,
    data_dir: str,
    collection_dir: str | None = None,
    encoder: Encoder = hashed_encoder,
) -> DataFrame:
    """Chunk, embed and store all passages, and return the collection. The job is idempotent."""
    collection = open_collection(
        spark, collection_dir or new_scratch_path(spark, "collection")
    )
    index_passages(_read_passages(spark, data_dir), collection, encoder)
    check_searchable(collection, encoder)
    return collection.read_vectors().drop("load_no")


def rag_index_append(
    spark: SparkSession,
    data_dir: str,
    collection_dir: str | None = None,
    first_titles_before: str = "M",
    encoder: Encoder = hashed_encoder,
) -> DataFrame:
    """Index a subset of the articles, incrementally add the rest, and return each chunk with its load number."""
    collection = open_collection(
        spark, collection_dir or new_scratch_path(spark, "collection")
    )
    passages_df = spread(read_table(spark, data_dir, "qa_passages"))
    for load_no, batch_df in enumerate(
        (passages_df.filter(col("title") < first_titles_before), passages_df), start=1
    ):
        index_passages(batch_df, collection, encoder, load_no)
    return (
        collection.read_vectors()
        .withColumn("dimensions", size("embedding"))
        .drop("embedding")
    )


def search_collection(
    spark: SparkSession,
    data_dir: str,
    collection_dir: str,
    recall: float = SEARCH_RECALL,
    cells: int | None = None,
    encoder: Encoder = hashed_encoder,
) -> DataFrame:
    """Retrieve the top two chunks per question from an existing collection and build the answer prompts.

    Fails if the collection does not exist. The default encoder's sparse vectors use exact search. For dense
    vectors, setting ``cells`` (the number of index cells to probe) skips the recall measurement.
    """
    questions_df = spread(read_table(spark, data_dir, "qa_passages"))
    return retrieve_prompts(
        questions_df,
        open_collection(spark, collection_dir),
        encoder,
        recall=recall,
        cells=cells,
    )


def answer_from_collection(
    spark: SparkSession,
    data_dir: str,
    collection_dir: str,
    output_dir: str | None = None,
    recall: float = SEARCH_RECALL,
    cells: int | None = None,
    language_model: ModelLoader = extractive_model,
    encoder: Encoder = hashed_encoder,
) -> DataFrame:
    """Answer every question using chunks from an existing collection, and write the answers with their sources.

    ``language_model`` loads a function that maps prompts to answers. The default only extracts text from the context.
    """
    prompts_df = search_collection(
        spark, data_dir, collection_dir, recall, cells, encoder
    )
    return publish(
        answer_questions(prompts_df, language_model),
        output_dir or new_scratch_path(spark, "answers"),
    )


def build_scratch_index(spark: SparkSession, data_dir: str) -> str:
    """Index the passages in ``data_dir`` into a new scratch collection and return its path."""
    collection_dir = new_scratch_path(spark, "collection")
    index_passages(
        _read_passages(spark, data_dir),
        open_collection(spark, collection_dir),
        hashed_encoder,
    )
    return collection_dir


def rag_retrieve_prompts(
    spark: SparkSession, data_dir: str, recall: float = SEARCH_RECALL
) -> DataFrame:
    """Index the passages in ``data_dir``, then build a prompt for each question."""
    return search_collection(
        spark, data_dir, build_scratch_index(spark, data_dir), recall
    )


def rag_answer_questions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recall: float = SEARCH_RECALL,
) -> DataFrame:
    """Index the passages in ``data_dir``, then answer each question."""
    return answer_from_collection(
        spark, data_dir, build_scratch_index(spark, data_dir), output_dir, recall
    )
