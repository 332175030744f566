"""Streaming results are independent of arrival order, duplicates, old files, batch boundaries and crashes."""

import datetime as dt
import os
from contextlib import contextmanager

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from datalathe.plans.retrieval.jobs import rag_index_build
from datalathe.sources import table
from datalathe.sources.commits import get_latest_output_path
from datalathe.streaming import assistant, demand, indexing, monitoring, sql
from datalathe.streaming.runner import Pace
from tests.compare import assert_matches_sql, assert_same_table
from tests.helpers import rows, write_input

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def write_stream_file(source, input_name, input_dir, part, mask):
    (input_dir / f"{input_name}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        source.filter(mask), input_dir / f"{input_name}.parquet" / f"{part}.parquet"
    )


@contextmanager
def crash_after_writing(monkeypatch, table_name):
    """Fail the stream after a write to the given table, before Spark commits the batch to its checkpoint."""
    original_commit = table.commit

    def commit_and_crash(spark, root, *args):
        original_commit(spark, root, *args)
        if root.endswith(table_name):
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(table, "commit", commit_and_crash)
        yield


def run_with_overlapping_batches(
    spark, data_dir, tmp_path, monkeypatch, job, input_name, crash_after
):
    source = pq.read_table(f"{data_dir}/{input_name}.parquet")
    split_values = np.random.default_rng(0).random(source.num_rows)
    if job is monitoring.stream_drift_monitor:
        split_values[
            source["scored_at"].to_numpy()
            < np.datetime64(monitoring.MONITOR_START_DATE)
        ] = 0
    job_args = spark, str(tmp_path), str(tmp_path / "out")
    write_stream_file(source, input_name, tmp_path, "first", split_values < 0.6)
    job(*job_args, pace=ONE_FILE_PER_BATCH)
    write_stream_file(source, input_name, tmp_path, "second", split_values > 0.4)
    os.utime(tmp_path / f"{input_name}.parquet" / "second.parquet", (0, 0))
    with crash_after_writing(monkeypatch, crash_after):
        job(*job_args, pace=ONE_FILE_PER_BATCH)
    return job(*job_args, pace=ONE_FILE_PER_BATCH)


CASES = {
    assistant.stream_request_routing: (
        "agent_requests",
        "responses",
        sql.HOURLY_ROUTES,
    ),
    assistant.stream_agent_sessions: ("agent_requests", "sessions", sql.SESSIONS),
    demand.stream_demand_daily_totals: ("demand_history", "current", sql.DAILY_TOTALS),
    demand.stream_demand_next_day_features: (
        "demand_history",
        "features",
        sql.NEXT_DAY_FEATURES,
    ),
    monitoring.stream_drift_monitor: (
        "prediction_log",
        "bin_counts",
        sql.CONFIDENCE_DRIFT,
    ),
    monitoring.stream_prediction_accuracy: (
        "prediction_log",
        "windows",
        sql.SLIDING_ACCURACY,
    ),
}


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_stream_matches_batch_result_after_recovery(
    spark, data_dir, tmp_path, monkeypatch, job
):
    input_name, crash_after, statement = CASES[job]
    result = run_with_overlapping_batches(
        spark, data_dir, tmp_path, monkeypatch, job, input_name, crash_after
    )
    assert_matches_sql(result, statement, data_dir)


def test_streaming_index_matches_batch_index_after_recovery(
    spark, data_dir, tmp_path, monkeypatch
):
    job = indexing.stream_rag_indexing
    result = run_with_overlapping_batches(
        spark, data_dir, tmp_path, monkeypatch, job, "qa_passages", "out"
    )
    assert_same_table(result.toArrow(), rag_index_build(spark, data_dir).toArrow())


def test_late_arriving_exit_closes_session_earlier(spark, tmp_path):
    def make_ts(day):
        return dt.datetime(2024, 3, day)

    # Synthetic requests.
    first_batch = [
        (1, 7, make_ts(1), "hello"),
        (3, 7, make_ts(3), " exit"),
        (4, 7, make_ts(4), "exit"),
        (5, 7, make_ts(5), None),
    ]
    for part, batch, expected in (
        ("a", first_batch, (make_ts(4), 2, 1)),
        ("b", [(2, 7, make_ts(2), "EXIT")], (make_ts(2), 1, 3)),
    ):
        input_dir = write_input(tmp_path, "agent_requests", batch, part)
        assert rows(
            assistant.stream_agent_sessions(spark, input_dir, str(tmp_path / "out"))
        ) == [(7, make_ts(1), *expected)]


NOON = dt.datetime(2024, 3, 1, 12)
# For each stream: its input table, a factory for synthetic rows with unique keys, and the tables those rows update.
STATE_GROWTH_CASES = {
    assistant.stream_agent_sessions: (
        "agent_requests",
        lambda n: (n, n, NOON, "hello"),
        ["sessions"],
    ),
    demand.stream_demand_daily_totals: (
        "demand_history",
        lambda n: (NOON.date(), n, 1, 5, NOON),
        ["history/current", "totals"],
    ),
    demand.stream_demand_next_day_features: (
        "demand_history",
        lambda n: (NOON.date(), 1, n, 5, NOON),
        ["features"],
    ),
    indexing.stream_rag_indexing: (
        "qa_passages",
        lambda n: (n, None, f"passage {n}", None),
        [""],
    ),
}


@pytest.mark.parametrize("job", STATE_GROWTH_CASES, ids=lambda job: job.__name__)
def test_incremental_batch_writes_only_new_rows(spark, tmp_path, job):
    input_name, make_row, output_tables = STATE_GROWTH_CASES[job]
    for part, keys in (("a", range(200)), ("b", range(200, 210))):
        result = job(
            spark,
            write_input(tmp_path, input_name, list(map(make_row, keys)), part),
            str(tmp_path / "out"),
        )
    assert result.count() == 210
    for table_name in output_tables:
        assert (
            spark.read.parquet(
                get_latest_output_path(spark, str(tmp_path / "out" / table_name))
            ).count()
            == 10
        )


def test_drift_monitor_fails_until_baseline_arrives(spark, tmp_path):
    monitored_row, baseline_row = (
        (day, "m", dt.datetime(2024, 3, day), 0, [0.1] * 10) for day in (9, 1)
    )
    input_dir = write_input(tmp_path, "prediction_log", [monitored_row], "a")
    with pytest.raises(ValueError, match="no predictions before 2024-03-08"):
        monitoring.stream_drift_monitor(spark, input_dir, str(tmp_path / "out"))
    write_input(tmp_path, "prediction_log", [baseline_row], "b")
    assert (
        monitoring.stream_drift_monitor(spark, input_dir, str(tmp_path / "out")).count()
        == 1
    )
