"""Helpers for reading results and writing test input tables."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from datalathe.sources.schemas import SCHEMAS

NAN, INF = float("nan"), float("inf")


def values(df: DataFrame, column=None) -> list:
    """Collect one column's values in row order."""
    return [row[0] for row in (df if column is None else df.select(column)).collect()]


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def to_matrix(column: pd.Series) -> np.ndarray:
    """Convert an array column to a matrix of doubles."""
    return np.stack(column.to_list()).astype(float)


def make_train_test_split(
    make_df, inputs: np.ndarray, labels: np.ndarray, as_vector: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Return train and test DataFrames, holding out every fourth row for testing."""
    records = [
        (i, row, float(label))
        for i, (row, label) in enumerate(zip(inputs.tolist(), labels, strict=True))
    ]
    df = make_df("row_id long, inputs array<double>, label double", records)
    if as_vector:
        df = df.withColumn("features", array_to_vector(col("inputs")))
    return df.where("row_id % 4 > 0"), df.where("row_id % 4 = 0")


def write_input(
    data_dir: Path, name: str, records: list[tuple], part: str = "part-0"
) -> str:
    """Write records to one part file of an input table and return the data directory."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    table_path = data_dir / f"{name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    pq.write_table(
        pa.Table.from_pylist(row_dicts, schema), table_path / f"{part}.parquet"
    )
    return str(data_dir)


def read_input(data_dir: str, name: str) -> pd.DataFrame:
    """Read an input table into a pandas DataFrame."""
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def read_report(path: Path) -> pd.DataFrame:
    """Read the latest committed CSV report under ``path``, concatenating its files in filename order."""
    latest_dir = max(marker.parent for marker in path.glob("*/_COMMITTED"))
    return pd.concat(
        map(pd.read_csv, sorted(latest_dir.glob("*.csv"))), ignore_index=True
    )
