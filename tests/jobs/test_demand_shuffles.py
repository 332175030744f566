import datetime as dt

import pytest

from datalathe.plans.demand import analysis, history
from tests.helpers import rows, write_input


def sales(day_offsets, load_date, store=1, item=1):
    start_date = dt.date(2017, 1, 1)
    loaded_at = dt.datetime.fromisoformat(load_date)
    return [
        (
            start_date + dt.timedelta(offset),
            store,
            item,
            loaded_at.day + item,
            loaded_at,
        )
        for offset in day_offsets
    ]


@pytest.fixture
def ranked(monkeypatch):
    """Capture the record versions shuffled for deduplication, one DataFrame per `top_k` call."""
    captured_dfs, original_top_k = [], history.top_k

    def spy_top_k(versions_df, *args):
        captured_dfs.append(versions_df)
        return original_top_k(versions_df, *args)

    monkeypatch.setattr(history, "top_k", spy_top_k)
    return captured_dfs


def test_single_batch_history_is_read_without_shuffle(spark, tmp_path, capsys):
    lines = [f"1,1,2017-01-0{day},{day},2017-01-09 01:00:00" for day in (1, 2, 2)]
    (tmp_path / "feed.csv").write_text(
        "\n".join(["store,item,sale_date,sales,loaded_at", *lines])
    )
    history_df = history.ingest_demand_files(spark, [str(tmp_path / "feed.csv")])
    assert rows(history_df.select("sales", "versions")) == [(1, 1), (2, 2)]
    history_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_upsert_outcomes_shuffle_only_affected_dates(spark, tmp_path, ranked):
    path = write_input(
        tmp_path,
        "demand_history",
        sales(range(300), "2017-11-01") + sales([298, 300], "2017-12-02"),
    )
    upserted_df = history.demand_history_upsert(spark, path)
    assert rows(upserted_df.groupBy("outcome").count()) == [
        ("inserted", 1),
        ("unchanged", 299),
        ("updated", 1),
    ]
    assert [versions_df.count() for versions_df in ranked] == [4]


def test_store_item_means_avoids_map_lookups(spark, tmp_path, capsys):
    records = [
        sale
        for key in ((1, 2), (1, 4), (2, 1), (2, 3), (2, 5))
        for sale in sales([0], "2017-11-01", *key)
    ]
    means_df = analysis.demand_store_item_means(
        spark, write_input(tmp_path, "demand_history", records)
    )
    assert rows(means_df) == [
        (1, 2, [None, 3, None, 5, None]),
        (2, 3, [2, None, 4, None, 6]),
    ]
    means_df.explain()
    plan = capsys.readouterr().out
    assert "REPARTITION_BY_NUM" in plan and "map_from_entries" not in plan
