import datetime as dt
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window

from datalathe.operators import windows
from tests.helpers import rows, values

START_DATE = dt.date(2020, 1, 1)


def day(offset):
    return START_DATE + dt.timedelta(int(offset))


@pytest.fixture
def sales():
    """Return 60 days of sales for one shop, with missing dates, a null and consecutive zeros."""
    rng = np.random.default_rng(3)
    sales_by_offset = {
        offset: int(rng.integers(-2, 50)) for offset in range(60) if rng.random() < 0.8
    }
    return sales_by_offset | {5: None} | dict.fromkeys(range(20, 30), 0)


def create_sales_history_df(frame, sales, dtype="long"):
    return frame(
        f"shop int, date date, sold {dtype}",
        [(1, day(offset), sold) for offset, sold in sales.items()],
    )


def test_blocked_windows_match_single_window_per_series(frame, as_if_large):
    df = frame(
        "key string, id int, x double",
        [("hot" if n % 5 else None, n, float(n * n % 11)) for n in range(120)],
    )

    def build_features(window):
        change_cols = {
            "change": windows.difference("x", window),
            "growth": windows.pct_change("x", window, shift=1),
        }
        return (
            windows.lags("x", [4], window)
            | change_cols
            | {"mean": windows.rolling_mean("x", 4, window)}
        )

    blocked_df = windows.add_trailing_columns(
        df, ["key"], ["id"], 4, build_features, block_rows=7
    ).drop("row_index")
    assert rows(blocked_df) == rows(
        df.withColumns(build_features(Window.partitionBy("key").orderBy("id")))
    )
