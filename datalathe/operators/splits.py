"""Split rows deterministically into training, validation and test sets."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, when

from datalathe.functions.columns import ColumnLike, constant_array
from datalathe.functions.numeric import seeded_hash, seeded_uniform
from datalathe.operators.ordering import number_rows, row_index


class SplitBounds(NamedTuple):
    """Row index bounds of a split: train on ``[0, train_end)`` and test on ``[train_end, test_end)``."""

    train_end: int
    test_end: int


def ordered_split(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    fraction: float = 0.8,
    min_train_rows: int = 1,
) -> tuple[DataFrame, SplitBounds]:
    """Add ``row_index`` and ``subset``: the first ``fraction`` of the rows are ``train`` and the rest ``test``."""
    indexed, n = number_rows(df, order_by)
    split = SplitBounds(
        min(n, max(min_train_rows, math.floor(Fraction(str(fraction)) * n))), n
    )
    return (
        indexed.withColumn(
            "subset",
            when(col("row_index") < split.train_end, "train").otherwise("test"),
        ),
        split,
    )


def date_holdout(
    df: DataFrame, date: str, start: dt.date, valid_from: dt.date, valid_to: dt.date
) -> DataFrame:
    """Add ``subset``: ``train`` from ``start`` until the validation window, ``valid`` within it. Drop other rows."""
    subset = when(col(date) < lit(valid_from), "train").otherwise("valid")
    return df.filter(col(date).between(lit(start), lit(valid_to))).withColumn(
        "subset", subset
    )


def expanding_split_bounds(n: int, folds: int | None = None) -> list[SplitBounds]:
    """Return expanding-window splits with equal-sized test sets, the last of which ends at index ``n``.

    Defaults to three folds, or two if there are fewer than 15 rows.
    """
    folds = folds or min(3, max(2, n // 5))
    size = n // (folds + 1)
    return (
        [SplitBounds(start, start + size) for start in range(n - folds * size, n, size)]
        if size
        else []
    )


def expanding_folds(indexed: DataFrame, splits: Sequence[SplitBounds]) -> DataFrame:
    """Replicate each row for every ``fold`` that includes its ``row_index``, adding its train or test ``role``."""
    bounds = constant_array(
        (split._asdict() for split in splits),
        "struct<train_end: bigint, test_end: bigint>",
    )
    exploded = indexed.select("*", posexplode(bounds).alias("fold", "_span"))
    role = when(col("row_index") < col("_span.train_end"), "train").otherwise("test")
    return (
        exploded.filter(col("row_index") < col("_span.test_end"))
        .withColumn("role", role)
        .drop("_span")
    )


def bounded_sample(
    df: DataFrame, id_column: str, size: int, n: int, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of ``size`` out of ``n`` rows. Pre-filtering keeps the final sort small."""
    with_random = df.withColumn("_draw", seeded_uniform(seed, id_column))
    return (
        with_random.filter(col("_draw") * n <= 4 * size)
        .orderBy("_draw")
        .limit(size)
        .drop("_draw")
    )


def stratified_split(
    df: DataFrame,
    label: str,
    id_column: str,
    test_fraction: float = 0.25,
    folds: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Add ``subset`` and, for training rows, a cross-validation ``fold``, both with exact class proportions.

    Each class is ordered by a hash of the seed and the unique id, so the result is independent of storage order.
    """
    hashed = df.withColumn("_draw", seeded_hash(seed, id_column))
    indexed = row_index(hashed, ["_draw", id_column], [label], "_position", "_size")
    train_index = col("_position") - F.round(col("_size") * test_fraction).cast("long")
    split_columns = {
        "subset": when(train_index < 0, "test").otherwise("train"),
        "fold": when(train_index >= 0, train_index % folds).cast("int"),
    }
    return indexed.withColumns(split_columns).drop("_draw", "_position", "_size")


def stratified_folds(
    df: DataFrame, label: str, id_column: str, folds: int = 5, seed: int = 42
) -> DataFrame:
    """Assign every row a seeded random ``fold``. Within each class, fold sizes differ by at most one."""
    return stratified_split(df, label, id_column, 0.0, folds, seed).drop("subset")
