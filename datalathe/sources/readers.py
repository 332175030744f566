"""Read input tables from Parquet, CSV, JSON Lines or plain text with declared schemas."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    from_csv,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    size,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from datalathe.functions.columns import as_column, quote_identifier
from datalathe.operators.ordering import row_index
from datalathe.runtime import checkpoint, collect_at_most
from datalathe.sources.commits import exists, list_commits
from datalathe.sources.schemas import MULTILINE_TABLES, SCHEMAS

FORMATS = ("parquet", "csv", "jsonl", "txt")
CSV_OPTIONS = {"header": True, "escape": '"', "enforceSchema": False}
MAX_HEADERS = 100
_MALFORMED_COLUMN = "_malformed"


def find_first_existing_path(spark: SparkSession, paths: str | Sequence[str]) -> str:
    """Return the first candidate path that exists."""
    candidates = [paths] if isinstance(paths, str) else list(paths)
    for path in candidates:
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"None of these inputs exists: {', '.join(candidates)}")


def resolve_table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Resolve a table's path in ``data_dir``, trying ``<table_name>.<format>`` and then the latest ingest commit."""
    commit_paths = [
        commit.path for commit in list_commits(spark, f"{data_dir}/{table_name}")[-1:]
    ]
    return find_first_existing_path(
        spark,
        [
            *(f"{data_dir}/{table_name}.{extension}" for extension in FORMATS),
            *commit_paths,
        ],
    )


def _match_columns(
    source_columns: Sequence[str], schema: StructType, path: str
) -> dict[str, str]:
    """Map each schema column to its source header, ignoring case and surrounding whitespace."""
    headers = {header.strip().lower(): header for header in source_columns}
    missing_columns = [name for name in schema.names if name.lower() not in headers]
    if missing_columns:
        raise ValueError(
            f"{path} lacks the columns {', '.join(missing_columns)}; it has {', '.join(source_columns) or 'none'}."
        )
    return {name: headers[name.lower()] for name in schema.names}


def conform_to_schema(df: DataFrame, schema: str, source: str) -> DataFrame:
    """Select, rename and cast the columns of ``df`` to match ``schema``."""
    target_schema = StructType.fromDDL(schema)
    headers = _match_columns(df.columns, target_schema, source)
    return df.selectExpr(
        *(
            f"cast({quote_identifier(headers[f.name])} as {f.dataType.simpleString()}) as {quote_identifier(f.name)}"
            for f in target_schema
        )
    )


def _require_existing_paths(
    spark: SparkSession, paths: str | Sequence[str]
) -> list[str]:
    unique_paths = list(dict.fromkeys([paths] if isinstance(paths, str) else paths))
    missing_paths = [path for path in unique_paths if not exists(spark, path)]
    if missing_paths or not unique_paths:
        raise FileNotFoundError(
            f"These inputs are missing: {', '.join(missing_paths) or 'none was named'}"
        )
    return unique_paths


def _group_files_by_header(
    spark: SparkSession, path: str
) -> list[tuple[str, list[str]]]:
    """Group the files under ``path`` by header line, including any trailing carriage return."""
    lines_df = spark.read.text(path, lineSep="\n").filter(
        col("_metadata.file_block_start") == 0
    )
    indexed_df = lines_df.select(
        "value", "_metadata.file_path", monotonically_increasing_id().alias("place")
    )
    headers_df = (
        indexed_df.filter(col("value").rlike(r"\S"))
        .groupBy("file_path")
        .agg(min_by("value", "place").alias("line"))
    )
    header_groups = collect_at_most(
        headers_df.groupBy("line").agg(collect_list("file_path")),
        MAX_HEADERS,
        f"headers in {path}",
    )
    return [
        (header, sorted(map(unquote, uris))) for header, uris in sorted(header_groups)
    ]


def _build_csv_readers(
    spark: SparkSession, path: str, multi_line: bool
) -> list[Callable[..., DataFrame]]:
    """Build CSV readers for ``path``. In multiline mode, each distinct header and line separator gets its own."""

    def read(files: str | list[str], **options) -> DataFrame:
        return spark.read.csv(files, **CSV_OPTIONS, **options)

    if not multi_line:
        return [partial(read, path)]
    # Set lineSep explicitly so the parser does not rewrite carriage returns inside quoted fields.
    header_groups = _group_files_by_header(spark, path) or [("", [path])]
    return [
        partial(read, files, multiLine=True, lineSep=_detect_line_separator(header))
        for header, files in header_groups
    ]


def _detect_line_separator(header: str) -> str:
    return "\r\n" if header.endswith("\r") else "\n"


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read and union the CSV files in ``paths``. Empty fields are null; malformed fields or missing paths fail the job.

    Schema columns are matched by header name. Without a schema, all columns are strings. With ``multi_line``,
    quoted fields may contain line breaks, but each file is read by a single task. Each file may use
    LF or CRLF line endings.
    """

    def read_path(path: str) -> Iterator[DataFrame]:
        for reader in _build_csv_readers(spark, path, multi_line):
            raw_df = reader(mode="FAILFAST")
            yield raw_df if schema is None else conform_to_schema(raw_df, schema, path)

    return reduce(
        DataFrame.unionByName,
        (
            df
            for path in _require_existing_paths(spark, paths)
            for df in read_path(path)
        ),
    )


def _read_permissive(
    reader: Callable[..., DataFrame], path: str, target_schema: StructType
) -> DataFrame:
    source_columns = reader().columns
    headers = _match_columns(source_columns, target_schema, path)
    types = {headers[field.name]: field.dataType for field in target_schema}
    read_schema = StructType(
        [
            StructField(header, types.get(header, StringType()))
            for header in (*source_columns, _MALFORMED_COLUMN)
        ]
    )
    parsed_df = reader(schema=read_schema, columnNameOfCorruptRecord=_MALFORMED_COLUMN)

    corrupt_record = col(_MALFORMED_COLUMN)
    raw_fields = from_csv(
        corrupt_record,
        ", ".join(f"{quote_identifier(header)} string" for header in source_columns),
        {"escape": '"'},
    )
    parse_errors = (
        when(
            as_column(header).isNull() & raw_fields[header].isNotNull(),
            f"unreadable_{name}",
        )
        for name, header in headers.items()
    )
    return parsed_df.select(
        *(as_column(header).alias(name) for name, header in headers.items()),
        when(
            corrupt_record.isNotNull(), coalesce(*parse_errors, lit("malformed_row"))
        ).alias("problem"),
        coalesce(corrupt_record, to_csv(struct(*map(as_column, source_columns)))).alias(
            "raw"
        ),
    )


def read_csv_leniently(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: str,
    multi_line: bool = False,
) -> DataFrame:
    """Like ``read_csv``, but keep malformed rows, with the error in ``problem`` and the input record in ``raw``."""
    readers = (
        (reader, path)
        for path in _require_existing_paths(spark, paths)
        for reader in _build_csv_readers(spark, path, multi_line)
    )
    return reduce(
        DataFrame.unionByName,
        (
            _read_permissive(*reader_and_path, StructType.fromDDL(schema))
            for reader_and_path in readers
        ),
    )


def add_line_numbers(scan_df: DataFrame, output_column: str = "line_no") -> DataFrame:
    """Add 1-based line numbers to a file scan, ordered by file path and then by position in the file."""
    sort_keys = {
        "_file": col("_metadata.file_path"),
        "_split": col("_metadata.file_block_start"),
        "_place": monotonically_increasing_id(),
    }
    indexed_df = row_index(
        checkpoint(scan_df.withColumns(sort_keys)), list(sort_keys), name=output_column
    )
    return indexed_df.select(
        (col(output_column) + 1).alias(output_column), *map(as_column, scan_df.columns)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain text files as ``(line_no, text)`` rows."""
    return add_line_numbers(
        spark.read.text(find_first_existing_path(spark, path))
    ).withColumnRenamed("value", "text")


def read_file(
    spark: SparkSession, path: str, schema: str, multi_line: bool = False
) -> DataFrame:
    """Read a file or directory, inferring the format from its extension and defaulting to Parquet."""
    if path.endswith(".csv"):
        return read_csv(spark, path, schema, multi_line)
    if path.endswith(".jsonl"):
        return spark.read.schema(schema).json(path, mode="FAILFAST")
    return conform_to_schema(
        read_lines(spark, path) if path.endswith(".txt") else spark.read.parquet(path),
        schema,
        path,
    )


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, multi_line: bool | None = None
) -> DataFrame:
    """Read a declared input table from ``data_dir``. By default, only ``MULTILINE_TABLES`` use multiline CSV parsing."""
    is_multi_line = table_name in MULTILINE_TABLES if multi_line is None else multi_line
    return read_file(
        spark,
        resolve_table_path(spark, data_dir, table_name),
        SCHEMAS[table_name],
        is_multi_line,
    )


def read_corpus(
    spark: SparkSession,
    path: str,
    id_column: str,
    text_column: str,
    limit: int | None = None,
) -> DataFrame:
    """Read each document's ID and full text. For trial runs, ``limit`` keeps only the first documents by ID."""
    schema = (
        f"{quote_identifier(id_column)} bigint, {quote_identifier(text_column)} string"
    )
    corpus_df = read_file(
        spark, find_first_existing_path(spark, path), schema, multi_line=True
    )
    return corpus_df if limit is None else corpus_df.orderBy(id_column).limit(limit)


def read_tensors(
    spark: SparkSession, path: str, shape: Sequence[int], column: str = "pixels"
) -> DataFrame:
    """Read a Parquet table of flattened tensors. The job fails if a tensor's length does not match ``shape``."""
    has_expected_size = size(column) == math.prod(shape)
    shape_error = raise_error(
        lit(f"{column} in {path} does not have the shape {tuple(shape)}")
    )
    tensors_df = spark.read.parquet(find_first_existing_path(spark, path))
    return tensors_df.withColumn(
        column, when(has_expected_size, col(column)).otherwise(shape_error)
    )
