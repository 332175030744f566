"""Shared fixtures."""

import os

import pytest

from datalathe.models import dbscan
from datalathe.operators import batches, cells, components, grid, joins, postings
from datalathe.runtime import create_local_df
from datalathe.session import get_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR that job tests read",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # The tests run many small jobs once each, so the optimising JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = get_session(cores=4, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture
def frame(spark):
    """Build a DataFrame from a schema and rows; scalars are treated as single-column rows."""
    return lambda schema, rows: create_local_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Lower all size thresholds so that small inputs exercise the large-table code paths."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(batches, "FAN_IN", 2)
    monkeypatch.setattr(cells, "TILE_ROWS", 16)
    monkeypatch.setattr(grid, "BLOCK_ROWS", 40)
    monkeypatch.setattr(grid, "PIECE_ROWS", 10)
    monkeypatch.setattr(grid, "TILE_ROWS", 8)
    monkeypatch.setattr(postings, "SEGMENT_VECTORS", 70)
    monkeypatch.setattr(postings, "TILE_SEGMENTS", 8)
    monkeypatch.setattr(components, "TASK_EDGES", 40)
    monkeypatch.setattr(dbscan, "TASK_EDGES", 400)
    monkeypatch.setattr(dbscan, "HUBS", 60)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test on both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
