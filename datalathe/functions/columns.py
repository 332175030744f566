"""Helpers for referencing columns and building literals."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit

ColumnLike = Column | str


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, so that it may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(quote_identifier(column)) if isinstance(column, str) else column


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build a constant array from a single JSON literal, avoiding one call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
