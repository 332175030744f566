"""Execution helpers shared by all jobs: reliable checkpoints, scratch directories, caching and bounded collects."""

from __future__ import annotations

import gc
import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, partial
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_JOBS = 8
_SMALL_TASK_COUNT = 8


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; only a local session may do without the setting."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="datalathe-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage to truncate its lineage and survive executor loss."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint root, for jobs run without an output directory."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@cache
def settle_worker() -> None:
    """Exclude this Python worker's existing objects from cyclic garbage collection to speed up very short tasks.

    Workers run GC after every task, and traversing all loaded modules can take longer than the task itself.
    """
    gc.collect()
    gc.freeze()


def get_parallelism(df: DataFrame) -> int:
    """Return the cluster's default parallelism."""
    return df.sparkSession.sparkContext.defaultParallelism


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the larger of the session's shuffle partition count and the default parallelism."""
    return max(
        get_parallelism(df),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def num_tasks_for_rows(
    n_rows: int, min_rows_per_task: int, max_rows_per_task: int
) -> int:
    """Derive a task count from the data size alone, so seeded results are reproducible across clusters."""
    return max(
        1,
        min(_SMALL_TASK_COUNT, math.ceil(n_rows / min_rows_per_task)),
        math.ceil(n_rows / max_rows_per_task),
    )


def get_num_partitions(df: DataFrame) -> int:
    """Return the partition count of a scan or checkpoint. Calling this on any other plan executes its shuffles."""
    return df.rdd.getNumPartitions()


def spread(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, unless it already has enough partitions."""
    parallelism = get_parallelism(scan_df)
    return (
        scan_df.repartition(parallelism)
        if get_num_partitions(scan_df) < parallelism
        else scan_df
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Submit independent Spark jobs concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Any], Any], items: Iterable
) -> list[Any]:
    """Apply ``func`` to each item using ``run_concurrently``."""
    return run_concurrently(spark, [partial(func, item) for item in items])


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising rather than truncating if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"Expected at most {limit:,} {description}, but there are more."
        )
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a local relation for fitted statistics or settings, so the optimiser knows its exact size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
