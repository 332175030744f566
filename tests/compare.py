"""Compare Spark results with reference results from DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_keys = [
        f.name
        for f in table.schema
        if not pa.types.is_floating(f.type) and not pa.types.is_nested(f.type)
    ]
    return (
        table.sort_by([(name, "ascending") for name in sort_keys])
        if sort_keys
        else table
    )


def _assert_same_values(
    name: str, actual: pa.Array, expected: pa.Array, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name} has other lengths"
        _assert_same_values(name, actual.flatten(), expected.flatten(), tolerance)
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(actual.type):
        values = (array.drop_null().to_numpy() for array in (actual, expected))
        np.testing.assert_allclose(
            *values, rtol=1e-9, atol=tolerance, equal_nan=False, err_msg=name
        )
    else:
        mismatch = pc.not_equal(actual, expected)
        assert actual.equals(
            expected
        ), f"{name}: {actual.filter(mismatch)[:3]}, not {expected.filter(mismatch)[:3]}"


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-12
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within a tolerance."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(
            name,
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            tolerance,
        )


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, tolerance: float = 1e-12
) -> None:
    """Assert that a job's result matches the output of the reference SQL on the same input data."""
    assert_same_table(result.toArrow(), run_sql(sql, data_dir), tolerance)
