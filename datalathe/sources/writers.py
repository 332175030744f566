"""Report and model sinks. Each call commits one complete version under ``path`` and returns its directory."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from datalathe.functions.columns import ColumnLike
from datalathe.runtime import map_concurrently, create_local_df
from datalathe.sources.commits import (
    commit,
    exists,
    get_folder_size,
    get_latest_output_path,
)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, order_by: Sequence[ColumnLike] = ()) -> str:
    """Write CSV files with a header. With ``order_by``, rows are globally sorted across files in filename order."""
    sorted_df = df.orderBy(*order_by) if order_by else df
    return commit(df.sparkSession, path, sorted_df.write.options(**_CSV_OPTIONS).csv)


def write_json(df: DataFrame, path: str) -> str:
    """Write one JSON object per line."""
    return commit(df.sparkSession, path, df.write.json)


def write_parquet(df: DataFrame, path: str) -> str:
    """Write Parquet files."""
    return commit(df.sparkSession, path, df.write.parquet)


def write_reports(
    spark: SparkSession, folder: str, reports: Mapping[str, DataFrame]
) -> None:
    """Write CSV reports concurrently, each to a subdirectory named after the report."""
    map_concurrently(
        spark, lambda name: write_csv(reports[name], f"{folder}/{name}"), reports
    )


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table and return the written rows."""
    return df.sparkSession.read.schema(df.schema).parquet(write_parquet(df, path))


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of the Parquet table under ``path``."""
    return spark.read.parquet(get_latest_output_path(spark, path))


def write_settings(spark: SparkSession, settings: Mapping, folder: str) -> None:
    """Write a small settings mapping to a new directory as one line of JSON."""
    create_local_df(spark, [(json.dumps(settings),)], "value string").write.text(folder)


def read_settings(spark: SparkSession, folder: str) -> dict:
    """Read settings saved by ``write_settings``."""
    return json.loads(spark.read.text(folder).first().value)


def save_model(
    spark: SparkSession, model: Transformer, path: str, metadata: Mapping | None = None
) -> str:
    """Save a fitted MLlib model or pipeline with metadata for downstream jobs."""

    def write(folder: str) -> None:
        (model if isinstance(model, PipelineModel) else PipelineModel([model])).save(
            f"{folder}/model"
        )
        write_settings(
            spark,
            {
                "bytes": get_folder_size(spark, f"{folder}/model"),
                "values": metadata or {},
            },
            f"{folder}/meta",
        )

    return commit(spark, path, write)


def load_model(spark: SparkSession, path: str) -> tuple[Transformer, dict]:
    """Load the latest model under ``path`` and its metadata. Raise if the model is missing or incomplete."""
    folder = get_latest_output_path(spark, path)
    paths_exist = all(
        exists(spark, f"{folder}/{subpath}") for subpath in ("meta/part-*", "model")
    )
    metadata = read_settings(spark, f"{folder}/meta") if paths_exist else None
    if metadata is None or metadata["bytes"] != get_folder_size(
        spark, f"{folder}/model"
    ):
        raise FileNotFoundError(
            f"The model saved in {folder} is incomplete; train it again."
        )
    pipeline = PipelineModel.load(f"{folder}/model")
    return pipeline if len(pipeline.stages) > 1 else pipeline.stages[0], metadata[
        "values"
    ]
