"""Skew-resistant joins that stay balanced when one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from datalathe.functions.columns import ColumnLike, as_column
from datalathe.runtime import checkpoint

BROADCAST_BYTES = 32 * 2**20
MAX_HOT_KEYS, MAX_HOT_BYTES = 2_000, 64 * 2**20
ROWS_PER_SALT = 100_000
FINGERPRINT_COLUMNS = ("_hash_1", "_hash_2")
_FIELD_OVERHEAD_BYTES = 16


def with_fingerprint(df: DataFrame, column: str) -> DataFrame:
    """Add ``FINGERPRINT_COLUMNS``: a 128-bit hash of an array column, which is faster to sort or join on than the array."""
    return df.withColumns(
        {name: xxhash64(lit(name), column) for name in FINGERPRINT_COLUMNS}
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so that null keys match each other."""
    aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    condition = reduce(
        and_, (as_column(key).eqNullSafe(col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _estimate_field_bytes(field: StructField) -> Column:
    value = as_column(field.name)
    data_type = field.dataType
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = array_size(value) * 8
    elif isinstance(data_type, ArrayType | MapType | StructType):
        payload_bytes = octet_length(to_json(value))
    else:
        return lit(_FIELD_OVERHEAD_BYTES)
    return coalesce(payload_bytes.cast("long"), lit(0)) + _FIELD_OVERHEAD_BYTES


class LookupTable:
    """A table with one row per key, prepared for joining to rows whose keys may be skewed.

    The table's size is estimated once, and it is broadcast if that is at most ``BROADCAST_BYTES``. For a larger
    table, only the entries for the ``MAX_HOT_KEYS`` most frequent keys are broadcast, so their rows avoid a shuffle.
    The remaining rows use a shuffle join in which no key can exceed ``1 / MAX_HOT_KEYS`` of the input rows.
    The number of hot keys is reduced if that many copies of the largest entry would exceed ``MAX_HOT_BYTES``.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = checkpoint(table)
        self.keys = list(keys)
        row_bytes = reduce(add, map(_estimate_field_bytes, self.table.schema))
        total_bytes, max_row_bytes = self.table.agg(
            F.sum(row_bytes), F.max(row_bytes)
        ).first()
        self.is_small = (total_bytes or 0) <= BROADCAST_BYTES
        self.n_hot_keys = min(MAX_HOT_KEYS, MAX_HOT_BYTES // (max_row_bytes or 1))

    def attach(
        self, rows: DataFrame, how: str = "left", rescan: bool = False
    ) -> DataFrame:
        """Join the table to ``rows``; ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.

        With a large table, ``rows`` is scanned three times, so it is checkpointed first. Set ``rescan``
        to skip the checkpoint when recomputing is cheaper.
        """
        if self.is_small:
            return rows.join(broadcast(self.table), self.keys, how)
        return self.attach_by_shuffle(rows if rescan else checkpoint(rows), how)

    def attach_by_shuffle(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join using the large-table strategy regardless of the table's size. Scans ``rows`` three times."""
        key_counts = rows.groupBy(*self.keys).agg(count("*").alias("_rows"))
        hot_keys = broadcast(
            checkpoint(
                key_counts.orderBy(desc("_rows")).limit(self.n_hot_keys).drop("_rows")
            )
        )
        hot_entries = broadcast(
            join_null_safe(self.table, hot_keys, self.keys, "left_semi")
        )
        hot_rows, cold_rows = (
            join_null_safe(rows, hot_keys, self.keys, join_type)
            for join_type in ("left_semi", "left_anti")
        )
        return hot_rows.join(hot_entries, self.keys, how).unionByName(
            cold_rows.join(self.table, self.keys, how)
        )


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    rescan: bool = False,
) -> DataFrame:
    """Join a table with one row per key to ``rows``; see ``LookupTable``."""
    return LookupTable(table, keys).attach(rows, how, rescan)


def join_one_to_many(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], rescan: bool = False
) -> DataFrame:
    """Inner join ``rows`` to a table that may have many rows per key, such as an inverted index.

    A table of at most ``BROADCAST_BYTES`` is broadcast. Otherwise each key gets one salt per ``ROWS_PER_SALT``
    input rows, and its table entries are replicated for each salt. See ``LookupTable.attach`` for ``rescan``.
    """
    lookup = LookupTable(table, keys)
    if lookup.is_small:
        return lookup.attach(rows, "inner")

    matched_rows = join_lookup(
        rows, lookup.table.select(*keys).distinct(), keys, "left_semi", rescan
    )
    # Hash a row ID so that duplicate rows are spread out too, and checkpoint so that task retries see the same salts.
    hashed_rows = checkpoint(
        matched_rows.withColumn("_salt", xxhash64(monotonically_increasing_id()))
    )
    salt_counts = hashed_rows.groupBy(*keys).agg(
        ceil(count("*") / ROWS_PER_SALT).alias("_salts")
    )
    hot_keys = LookupTable(salt_counts.filter(col("_salts") > 1), keys)
    n_salts = coalesce("_salts", lit(1))
    salted_rows = hot_keys.attach(hashed_rows, rescan=True).withColumn(
        "_salt", pmod("_salt", n_salts)
    )
    replicated_table = hot_keys.attach(lookup.table, rescan=True).withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted_rows.drop("_salts")
        .join(replicated_table.drop("_salts"), [*keys, "_salt"])
        .drop("_salt")
    )


def map_values(column: ColumnLike, mapping: Mapping) -> Column:
    """Map codes to labels using a small literal mapping. Unmapped codes become null."""
    map_expr = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return try_element_at(map_expr, as_column(column))


def join_target(
    features: DataFrame, facts: DataFrame, keys: Sequence[str], target: str
) -> DataFrame:
    """Left join the actual ``target`` to feature rows, null where unmatched. Both sides must have one row per key."""
    return features.join(facts.select(*keys, target), list(keys), "left")


def join_group_values(
    rows: DataFrame, values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join the per-group columns of ``values`` to each row. Without keys, ``values`` must be a single row."""
    value_columns = [name for name in values.columns if name not in keys]
    if not keys:
        global_values = values.first() or dict.fromkeys(value_columns)
        return rows.withColumns(
            {
                name: lit(global_values[name]).cast(values.schema[name].dataType)
                for name in value_columns
            }
        )
    # Null struct fields compare as equal, so a struct join key treats a null key as its own group.
    group_key = struct(*keys).alias("_group")
    return join_lookup(
        rows.select("*", group_key),
        values.select(group_key, *value_columns),
        ["_group"],
    ).drop("_group")
