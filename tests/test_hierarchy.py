import numpy as np
import pytest

from datalathe.operators import hierarchy, joins
from tests.helpers import rows

SCHEMA = "store long, item long, day int, base_forecast double"


def nodes():
    keys = [
        (store, item, day)
        for store in (1, 2, None)
        for item in (1, 2, 3, None)
        for day in (1, 2)
    ]
    rng = np.random.default_rng(0)
    return [
        (*key, float(rng.exponential(5))) for key in keys if key[:2] != (None, None)
    ]


def test_reconcile_does_not_broadcast_lookup_tables(frame, monkeypatch):
    monkeypatch.setattr(
        joins.LookupTable,
        "__init__",
        lambda *_: pytest.fail("A table was prepared for a broadcast."),
    )
    reconciled = hierarchy.reconcile(
        frame(SCHEMA, nodes()), ["store", "item"], "day"
    ).toPandas()
    store_totals = reconciled[reconciled["item"].isna()].sort_values(["store", "day"])
    assert list(store_totals.forecast) == pytest.approx(
        list(reconciled.dropna().groupby(["store", "day"]).forecast.sum())
    )


def test_join_fallback_matches_in_task_reconciliation(frame, monkeypatch):
    in_task_result = rows(
        hierarchy.reconcile(
            frame(SCHEMA, nodes()), ["store", "item"], "day", tolerance=8
        )
    )
    monkeypatch.setattr(hierarchy, "TASK_NODES", 5)
    join_result = rows(
        hierarchy.reconcile(
            frame(SCHEMA, nodes()), ["store", "item"], "day", tolerance=8
        )
    )
    assert (
        join_result == list(map(pytest.approx, in_task_result))
        and in_task_result[-1][-1] != in_task_result[-1][-2]
    )
