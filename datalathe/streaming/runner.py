"""Read incoming files as a stream and apply each micro-batch to stored tables exactly once.

These jobs accept arbitrarily late data, so a watermark would drop rows and a state store would grow
without bound. State is kept in partitioned tables instead, and each micro-batch reads only the
partitions it affects. Writes are tagged with the batch ID, so replays after a restart are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datalathe.sources.commits import is_folder
from datalathe.sources.readers import CSV_OPTIONS, resolve_table_path
from datalathe.sources.schemas import SCHEMAS
from datalathe.sources.table import Table

# By default, Spark ignores new files modified more than a week before the latest file.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings. By default, the stream processes all available files and then stops."""

    files_per_batch: int = 1000
    poll_seconds: int | None = None


CATCH_UP = Pace()


def read_stream(
    spark: SparkSession, data_dir: str, name: str, pace: Pace = CATCH_UP
) -> DataFrame:
    """Read a declared input table as a stream of Parquet, CSV or JSON Lines files."""
    path = resolve_table_path(spark, data_dir, name)
    file_format = path.rpartition(".")[2].replace("jsonl", "json")
    options = {
        "maxFilesPerTrigger": pace.files_per_batch,
        **(CSV_OPTIONS if file_format == "csv" else {}),
    }
    reader = (
        spark.readStream.format(file_format)
        .schema(SCHEMAS[name])
        .options(maxFileAge=_MAX_FILE_AGE, **options)
    )
    # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
    return reader.load(path if is_folder(spark, path) else f"{path[:-1]}[{path[-1]}]")


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    folder: str,
    pace: Pace = CATCH_UP,
) -> None:
    """Call ``process_batch(batch, tag)`` for each micro-batch. Restarts resume from the checkpoint under ``folder``."""
    trigger = (
        {"processingTime": f"{pace.poll_seconds} seconds"}
        if pace.poll_seconds
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: process_batch(batch, f"batch{batch_id}")
    )
    writer.option("checkpointLocation", f"{folder}/progress").trigger(
        **trigger
    ).start().awaitTermination()


def append_new_events(
    event_log: Table, events: DataFrame, id_column: str, tag: str
) -> DataFrame:
    """Append and return the distinct ``events`` whose IDs are not in ``event_log``. A replay returns the same rows."""
    if not event_log.has_commit(tag):
        event_log.append(event_log.unseen(events, [id_column]), tag)
    return event_log.read_commit(tag)


def sum_by_key(increments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    return increments.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in increments.drop(*keys).columns)
    )


def append_batch_totals(
    totals: Table, increments: DataFrame, keys: Sequence[str], tag: str
) -> None:
    """Append a batch's per-key sums unless already committed. Apply ``sum_by_key`` to the table for overall totals."""
    if not totals.has_commit(tag):
        totals.append(sum_by_key(increments.select(*totals.schema.names), keys), tag)
