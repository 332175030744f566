"""Deduplicate versioned sales records and upsert new batches into the stored history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, to_csv, trunc, when

from datalathe.functions.calendar import year_month
from datalathe.operators.joins import join_lookup
from datalathe.operators.ordering import sort_order, top_k
from datalathe.operators.panel import Panel
from datalathe.runtime import collect_at_most, run_concurrently, new_scratch_path
from datalathe.sources.readers import read_csv_leniently, read_file, read_table
from datalathe.sources.schemas import SCHEMAS
from datalathe.sources.table import MAX_PARTITIONS, Table

SERIES_KEYS = ["store", "item"]
SERIES_DAY_KEYS = [*SERIES_KEYS, "sale_date"]
DEMAND_PANEL = Panel(tuple(SERIES_KEYS), "sale_date", "sales")
HORIZON_DAYS = 90
# Replays start from a snapshot of the rows loaded before this date.
REPLAY_START_DATE = dt.date(2017, 12, 1)

_CURRENT_SCHEMA = (
    "store bigint, item bigint, sale_date date, sales bigint, loaded_at timestamp_ntz"
)
_PRECEDENCE_COLUMNS = ("loaded_at", "sales", "batch_no")


def has_key() -> Column:
    """Return a predicate matching rows whose store, item and sale date are all non-null."""
    return (
        col("store").isNotNull()
        & col("item").isNotNull()
        & col("sale_date").isNotNull()
    )


def loaded_before(day: dt.date) -> Column:
    """Return a predicate matching rows loaded before the start of ``day``."""
    return col("loaded_at") < lit(day).cast("timestamp_ntz")


def get_current_rows(history_df: DataFrame) -> DataFrame:
    """Return the latest record for each series and day, with the number of ``versions`` seen.

    The most recently loaded row is kept even if its sales are null. Ties are broken by the highest sales.
    """
    by_key = history_df.filter(has_key()).groupBy(*SERIES_DAY_KEYS)
    latest_df = by_key.agg(
        F.max(struct("loaded_at", "sales")).alias("latest"),
        count("*").alias("versions"),
    )
    return latest_df.select(
        *SERIES_DAY_KEYS, "latest.sales", "latest.loaded_at", "versions"
    )


def get_current_sales(history_df: DataFrame) -> DataFrame:
    """Return the current ``sales`` for each series and day."""
    return get_current_rows(history_df).select(*SERIES_DAY_KEYS, "sales")


def get_date_range(history_df: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """Return the first and last sale date among rows with a complete key.

    All versions of a record have the same date, so no deduplication shuffle is needed.
    """
    min_date, max_date = (
        history_df.filter(has_key()).agg(F.min("sale_date"), F.max("sale_date")).first()
    )
    return min_date, max_date


def split_at_changes(
    rows: DataFrame, changes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those dated before all changes to their series in ``changes_df``, and the rest."""
    first_changes_df = changes_df.groupBy(*SERIES_KEYS).agg(
        F.min("sale_date").alias("_changed_from")
    )
    joined_df = join_lookup(rows, first_changes_df, SERIES_KEYS, rescan=True)
    is_affected = (col("sale_date") >= col("_changed_from")).eqNullSafe(True)
    return joined_df.filter(~is_affected).select(*rows.columns), joined_df.filter(
        is_affected
    ).select(*rows.columns)


def _select_latest_versions(
    versions_df: DataFrame, precedence: Sequence[str]
) -> DataFrame:
    return top_k(
        versions_df, sort_order(precedence, False), 1, SERIES_DAY_KEYS, "_place"
    ).drop("_place", "batch_no")


def read_latest_versions(
    table: Table, precedence: Sequence[str] = ("batch_no",)
) -> DataFrame:
    """Read the version with the highest ``precedence`` for each series and day. Keys must be unique per batch.

    Rows in the first batch that are dated before all later changes to their series are not shuffled.
    """
    base_df, delta_df = table.split()
    if delta_df is None:
        return base_df.drop("batch_no")
    unaffected_df, affected_df = split_at_changes(base_df, delta_df)
    return unaffected_df.drop("batch_no").union(
        _select_latest_versions(affected_df.union(delta_df), precedence)
    )


class HistoryStore:
    """Stores each batch's deduplicated rows, partitioned by month of sale, and quarantines invalid rows."""

    def __init__(self, spark: SparkSession, path: str, schema: str = _CURRENT_SCHEMA):
        self.current = Table(spark, f"{path}/current", schema, year_month("sale_date"))
        self.quarantine = Table(
            spark, f"{path}/quarantine", "raw string, reason string"
        )

    def read(
        self, months: Collection[str] | None = None, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest record for each series and day, optionally filtered by ``months`` and ``keys_df``."""
        if months is None and keys_df is None:
            return read_latest_versions(self.current, _PRECEDENCE_COLUMNS)
        versions_df = self.current.versions(months)
        filtered_df = (
            versions_df
            if keys_df is None
            else versions_df.join(keys_df, keys_df.columns, "left_semi")
        )
        return _select_latest_versions(
            filtered_df.select(*versions_df.columns), _PRECEDENCE_COLUMNS
        )

    def read_from(self, keys_df: DataFrame, months: Collection[str]) -> DataFrame:
        """Read the latest records in ``months`` for each series in ``keys_df``, from its earliest date there onward."""
        return _select_latest_versions(
            split_at_changes(self.current.versions(months), keys_df)[1],
            _PRECEDENCE_COLUMNS,
        )

    def outcomes(self, name: str) -> DataFrame:
        """Return the latest records with their ``outcome`` against batch ``name``: inserted, updated or unchanged."""
        base_df, delta_df = self.current.split(name)
        delta_df = base_df.limit(0) if delta_df is None else delta_df
        unaffected_df, affected_df = split_at_changes(base_df, delta_df)
        base_sales_df = affected_df.select(
            *SERIES_DAY_KEYS, struct("sales").alias("start")
        )
        is_unchanged = col("sales").eqNullSafe(col("start.sales"))
        outcome = (
            when(col("start").isNull(), "inserted")
            .when(is_unchanged, "unchanged")
            .otherwise("updated")
        )
        joined_df = _select_latest_versions(
            affected_df.union(delta_df), _PRECEDENCE_COLUMNS
        ).join(base_sales_df, SERIES_DAY_KEYS, "left")
        unchanged_df = unaffected_df.drop("batch_no").withColumn(
            "outcome", lit("unchanged")
        )
        return unchanged_df.unionByName(
            joined_df.withColumn("outcome", outcome).drop("start")
        )

    def add(self, rows: DataFrame, name: str | None = None) -> None:
        """Deduplicate and append ``rows``. One shuffle by date serves both deduplication and monthly file layout."""
        partitioned_df = rows.filter(has_key()).repartitionByRange(
            "sale_date", *SERIES_KEYS
        )
        self.current.append(get_current_rows(partitioned_df), name, rebalance=False)

    def merge(self, batch_df: DataFrame, name: str) -> list[str]:
        """Upsert a batch and return the affected months. Only the keys in the batch are written.

        The latest version of a record does not depend on batch order, and ``name`` prevents a replayed batch
        from being quarantined twice.
        """

        def quarantine_invalid_rows() -> None:
            if not self.quarantine.has_commit(name):
                missing_key_df = batch_df.filter(~has_key()).select(
                    to_csv(struct("*")), lit("missing_key")
                )
                self.quarantine.append(missing_key_df.toDF("raw", "reason"), name)

        def append_valid_rows() -> list[str]:
            self.add(batch_df, name)
            return self.current.partitions_of(batch_df.filter(has_key()))

        return run_concurrently(
            batch_df.sparkSession, [append_valid_rows, quarantine_invalid_rows]
        )[0]


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``demand_history`` store in ``data_dir`` if it exists, otherwise fall back to the raw feed."""
    store = HistoryStore(spark, f"{data_dir}/demand_history")
    return (
        store.read()
        if store.current.exists()
        else read_table(spark, data_dir, "demand_history")
    )


def read_batch(spark: SparkSession, path: str) -> DataFrame:
    """Read one batch of history rows."""
    return read_file(spark, path, SCHEMAS["demand_history"])


def ingest_demand_files(
    spark: SparkSession, paths: Sequence[str], output_dir: str | None = None
) -> DataFrame:
    """Load the given CSV files into the stored history, deduplicated to one row per series and day.

    Malformed rows and rows with a missing key are quarantined with a reason. Returns the stored table.
    """
    history_dir = output_dir or new_scratch_path(spark, "demand-history")
    store = HistoryStore(spark, history_dir, f"{_CURRENT_SCHEMA}, versions bigint")
    parsed_df = read_csv_leniently(spark, paths, SCHEMAS["demand_history"])
    parsed_df = parsed_df.withColumn(
        "reason", coalesce("problem", when(~has_key(), "missing_key"))
    )
    valid_df = parsed_df.filter(col("reason").isNull())
    rejected_df = parsed_df.dropna(subset=["reason"])
    new_rejected_df = rejected_df.select("raw", "reason").exceptAll(
        store.quarantine.read()
    )
    run_concurrently(
        spark,
        [lambda: store.add(valid_df), lambda: store.quarantine.append(new_rejected_df)],
    )
    return store.read()


def merge_demand_batch(
    spark: SparkSession, batch_path: str, batch_name: str, history_dir: str
) -> DataFrame:
    """Upsert a batch of new, late-arriving and restated sales, and return the current rows of the affected months."""
    store = HistoryStore(spark, history_dir)
    return store.read(store.merge(read_batch(spark, batch_path), batch_name))


def demand_history_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replay_from: dt.date = REPLAY_START_DATE,
) -> DataFrame:
    """Store a snapshot of the history as of ``replay_from``, then upsert later rows in one batch per load month.

    Returns the final table, with each row's ``outcome`` against the snapshot: inserted, updated or unchanged.
    """
    history_df = read_history(spark, data_dir)
    store = HistoryStore(spark, output_dir or new_scratch_path(spark, "demand-history"))
    initial_batch_name = f"before{replay_from:%Y%m%d}"
    if not (
        store.current.has_commit(initial_batch_name)
        and store.quarantine.has_commit(initial_batch_name)
    ):
        store.merge(history_df.filter(loaded_before(replay_from)), initial_batch_name)

    incremental_df = history_df.filter(~loaded_before(replay_from))
    load_months_df = incremental_df.select(
        trunc(col("loaded_at").cast("date"), "month")
    ).distinct()
    for (month,) in sorted(
        collect_at_most(load_months_df, MAX_PARTITIONS, "months of arrivals")
    ):
        next_month = (month + dt.timedelta(31)).replace(day=1)
        store.merge(
            incremental_df.filter(~loaded_before(month) & loaded_before(next_month)),
            f"month{month:%Y%m}",
        )
    return store.outcomes(initial_batch_name)
