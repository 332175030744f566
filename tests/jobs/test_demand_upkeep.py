import datetime as dt

import numpy as np
import pytest
from datalathe.operators.encoding import extend_label_codes
from datalathe.plans.demand import upkeep
from datalathe.plans.demand.history import read_history
from tests.helpers import rows

FIRST_DAY = dt.date(2017, 1, 1)
LOADED = dt.datetime(2018, 1, 1)


def make_constant_sales(levels: dict[int, int], n_days: int) -> list[tuple]:
    """Build records for a single store with constant daily sales per item."""
    dates = [FIRST_DAY + dt.timedelta(day) for day in range(n_days)]
    return [
        (date, 1, item, level, LOADED)
        for date in dates
        for item, level in levels.items()
    ]


def test_unseen_values_get_next_label_codes(frame):
    codes_df = frame("item long, item_code long", [(5, 0), (7, 1)])
    extended_df = extend_label_codes(
        frame("item long", [9, 2, 2, None, 7]), "item", codes_df
    )
    assert rows(extended_df) == [(2, 2), (5, 0), (7, 1), (9, 3)]


def test_update_requires_saved_model_and_at_least_one_round(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="final"):
        upkeep.update_demand_model(spark, str(tmp_path), str(tmp_path))
    with pytest.raises(ValueError, match="at least one round"):
        upkeep.update_demand_model(spark, str(tmp_path), str(tmp_path), rounds=0)
