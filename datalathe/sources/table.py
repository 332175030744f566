"""An append-only table of plain Parquet batches, each visible only once committed.

Data is never overwritten, merged or compacted. To update rows, a job appends new versions and selects the
current ones with a regular aggregation such as ``get_latest_records``.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from datalathe.runtime import collect_at_most, create_local_df
from datalathe.sources.commits import Commit, commit, list_commits, matching_paths

MAX_PARTITIONS = 200_000
_PARTITION_COLUMN = "part"


class Table:
    """An append-only table at ``path``. Batches are optionally partitioned by the non-null expression ``partition``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._is_partitioned = partition is not None
        self._partition = (
            partition.cast("string") if self._is_partitioned else lit("all")
        )
        self._known: dict[Commit, dict[str, str]] = {}

    def exists(self) -> bool:
        """Return whether any batch, even an empty one, has been committed."""
        return bool(self._batches())

    def has_commit(self, tag: str) -> bool:
        """Return whether a batch with this tag has been committed."""
        return any(batch.tag == tag for batch in self._batches())

    def partitions(self) -> list[str]:
        """List the non-empty partitions."""
        return sorted(
            {
                name
                for partition_dirs in self._batches().values()
                for name in partition_dirs
            }
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``."""
        partition_rows = collect_at_most(
            rows.select(self._partition).distinct(), MAX_PARTITIONS, "table partitions"
        )
        return [name for (name,) in partition_rows]

    def versions(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of all row versions with their increasing ``batch_no``, optionally pruned to ``partitions``."""
        partition_entries = (
            entry
            for partition_dirs in self._batches().values()
            for entry in partition_dirs.items()
        )
        return self._scan(
            path
            for name, path in partition_entries
            if partitions is None or name in partitions
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the same rows as ``versions``, without the ``batch_no`` column."""
        return self.versions(partitions).drop("batch_no")

    def read_commit(self, tag: str) -> DataFrame:
        """Read the first batch with this tag."""
        tagged_paths = (
            partition_dirs.values()
            for batch, partition_dirs in self._batches().items()
            if batch.tag == tag
        )
        return self._scan(next(tagged_paths, ())).drop("batch_no")

    def split(self, tag: str | None = None) -> tuple[DataFrame, DataFrame | None]:
        """Split ``versions`` into the first batch (matching ``tag``, if given) and the rest (``None`` if empty)."""
        batches = self._batches()
        first_batch = next(
            (batch for batch in batches if tag in (None, batch.tag)), None
        )
        other_paths = [
            path
            for batch, partition_dirs in batches.items()
            if batch != first_batch
            for path in partition_dirs.values()
        ]
        return self._scan(batches.get(first_batch, {}).values()), (
            self._scan(other_paths) if other_paths else None
        )

    def unseen(self, rows: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Anti-join ``rows`` against the matching partitions to keep only rows whose keys are not yet stored."""
        return rows.join(
            self.read(self.partitions_of(rows)), list(join_keys), "left_anti"
        )

    def append(
        self, rows: DataFrame, tag: str | None = None, rebalance: bool = True
    ) -> None:
        """Atomically append ``rows`` as one batch.

        Disable ``rebalance`` to avoid a shuffle when the input partitioning already produces well-sized files.
        """
        last_batch_no = max((batch.number for batch in self._batches()), default=0)
        batch_df = rows.select(
            *self.schema.names,
            lit(last_batch_no + 1).alias("batch_no"),
            self._partition.alias(_PARTITION_COLUMN),
        )
        if self._is_partitioned and rebalance:
            # Rebalancing coalesces small partitions into fewer files and splits skewed ones across tasks.
            batch_df = batch_df.hint("rebalance", _PARTITION_COLUMN)
        writer = batch_df.write.option("compression", "zstd").partitionBy(
            _PARTITION_COLUMN
        )
        commit(self.spark, self.path, writer.parquet, tag, last_batch_no)

    def _scan(self, partition_dirs: Iterable[str]) -> DataFrame:
        schema = StructType(list(self.schema)).add("batch_no", "integer")
        paths = list(partition_dirs)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return (
            reader.parquet(*paths) if paths else create_local_df(self.spark, [], schema)
        )

    def _batches(self) -> dict[Commit, dict[str, str]]:
        """Map each batch to its partition directories. Batches are immutable, so only uncached commits are listed."""
        batches = dict(self._known)
        for batch in list_commits(
            self.spark, self.path, max((batch.number for batch in batches), default=0)
        ):
            partition_dirs = matching_paths(
                self.spark, f"{batch.path}/{_PARTITION_COLUMN}=*"
            )
            batches[batch] = {
                unquote(path.rpartition("=")[2]): path for path in partition_dirs
            }
        self._known = batches
        return batches
