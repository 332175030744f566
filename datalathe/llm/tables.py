"""Corpus table schemas, and helpers for reading the tables, assigning folds and building join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32, struct, xxhash64

from datalathe.functions.columns import as_column
from datalathe.sources.readers import read_file, resolve_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables from a data directory."""
    return read_file(spark, resolve_table_path(spark, data_dir, name), SCHEMAS[name])


def in_fold(id_column: str, num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string, modulo ``num_folds``, equals ``fold``. Null ids are in no fold."""
    return (crc32(as_column(id_column).cast("string")) % num_folds).eqNullSafe(fold)


def row_key(id_column: str, text: str) -> Column:
    """Build a compact join key that distinguishes documents even when ids are null or duplicated."""
    return struct(
        as_column(id_column).alias("id"), xxhash64(as_column(text)).alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
