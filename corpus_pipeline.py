"""Five-stage pipeline that turns raw documents into a training mix. Each stage consumes the previous stage's output.

Every stage except the last preserves its input schema, including any extra columns, and returns an empty result for
empty input. Texts are never truncated. Documents are keyed by id and text together, so ids may be
null or duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from datalathe.llm.decontamination import drop_contaminated
from datalathe.llm.exact_dedup import drop_exact_duplicates
from datalathe.llm.jobs import SOURCE_WEIGHTS
from datalathe.llm.language import drop_unidentified, fit_language_model
from datalathe.llm.mixing import mix_sources, assign_cyclic_weights
from datalathe.llm.near_dedup import drop_near_duplicates
from datalathe.llm.tables import read_corpus_table
from datalathe.runtime import new_scratch_path
from datalathe.sources.writers import publish


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, contain no letters or cannot be confidently assigned a corpus language.

    The language model is fitted on the rows that have a ``lang`` label; all rows are then classified by text alone.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping one row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id from each near-duplicate cluster. Null text is treated as empty."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample sources to the cyclically assigned weights 5, 2 and 1. Drop texts with no words."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_source_weights),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output as Parquet under the stage name."""
    output_root = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = publish(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
