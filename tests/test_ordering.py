import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from datalathe.operators import joins, ordering, quantiles
from datalathe.operators.batches import sum_over_batches
from tests.helpers import INF, NAN, rows, values


@pytest.fixture
def skewed(frame):
    """Return matching Spark and pandas DataFrames with about 50% of rows on one hot key and 10% on a null key."""
    rng = np.random.default_rng(0)
    keys = rng.choice(
        ["hot", "a", "b", "c", "d", None], 300, p=[0.5, 0.1, 0.1, 0.1, 0.1, 0.1]
    )
    records = list(
        zip(
            keys,
            rng.permutation(300).tolist(),
            rng.integers(0, 40, 300).tolist(),
            strict=True,
        )
    )
    return frame("key string, id long, x long", records), pd.DataFrame(
        records, columns=["key", "id", "x"]
    )


def test_row_index_follows_global_sort_order(skewed, any_size):
    df, pdf = skewed
    indexed = (
        ordering.row_index(df, [desc("x"), "id"], size="n")
        .toPandas()
        .sort_values("row_index")
    )
    assert list(indexed.id) == list(
        pdf.sort_values(["x", "id"], ascending=[False, True]).id
    )
    assert list(indexed.row_index) == list(range(300)) and set(indexed.n) == {300}


def test_running_aggregates_span_range_partitions(skewed, any_size):
    df, pdf = skewed
    running_aggs = {"position": ("sum", lit(1)), "lowest": ("min", "x")}
    actual = ordering.add_running_aggregates(
        df, ["id"], ["key"], before=running_aggs, overall={"total": ("sum", "x")}
    )
    actual = actual.toPandas().sort_values("id")
    groups = pdf.sort_values("id").groupby("key", dropna=False).x
    assert list(actual.position.fillna(0)) == list(groups.cumcount())
    assert list(actual.total) == list(groups.transform("sum"))
    np.testing.assert_array_equal(
        actual.lowest, groups.transform(lambda x: x.cummin().shift())
    )


def test_sorting_puts_nulls_last(frame):
    df = frame("id int, x double", [(1, 2.0), (2, None), (3, 5.0), (4, 5.0)])
    assert values(ordering.sort_rows(df, ["x", "id"]), "id") == [1, 3, 4, 2]
    assert values(ordering.sort_rows(df, ["x", "id"], [False, True]), "id") == [
        3,
        4,
        1,
        2,
    ]
    assert rows(ordering.best_row_per_group(df, ["x", "id"], False)) == [(4, 5.0)]
    assert rows(ordering.top_k(df, [desc("id")], 2)) == [(3, 5.0, 2), (4, 5.0, 1)]
    assert rows(ordering.slice_rows(df, ["id"], 1, 3)) == [(2, None, 1), (3, 5.0, 2)]


@pytest.mark.parametrize("parts", [3, 10])
def test_quantiles_are_exact(skewed, any_size, parts):
    df, pdf = skewed
    for summary in quantiles.summarize_distribution(df, "x", parts, ["key"]).collect():
        x = pdf.x[pdf.key.fillna("") == (summary.key or "")]
        assert summary.edges == pytest.approx(
            np.quantile(x, np.linspace(0, 1, parts + 1))
        )
        assert (summary.n, summary.mean, summary.sum_of_squares) == pytest.approx(
            (len(x), x.mean(), x.var(ddof=0) * len(x))
        )


def test_quantiles_skip_missing_values(frame):
    assert quantiles.quantile_edges(
        frame("x double", [NAN, INF, None, 3.0]), "x", 2
    ) == [3, 3, 3]
    assert quantiles.quantile_edges(frame("x double", [NAN, None]), "x", 2) is None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_lookup_matches_builtin_join(skewed, frame, any_size, how):
    df = skewed[0]
    lookup_df = frame(
        "key string, name string", [("hot", "H"), ("a", "A"), ("unused", "U")]
    )
    assert rows(joins.join_lookup(df, lookup_df, ["key"], how)) == rows(
        df.join(lookup_df, "key", how)
    )


def test_join_lookup_distributes_duplicate_rows_across_partitions(
    spark, frame, as_if_large
):
    duplicates_df = spark.range(4000).select(lit(7).alias("key"))
    joined = joins.join_lookup(
        duplicates_df, frame("key long, name string", [(7, "seven")]), ["key"], "inner"
    )
    partition_sizes = values(joined.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 2500


def test_join_group_values_is_null_safe(skewed, any_size):
    df, pdf = skewed
    joined = (
        joins.join_group_values(df, df.groupBy("key").count(), ["key"])
        .toPandas()
        .sort_values("id")
    )
    assert list(joined["count"]) == list(
        pdf.sort_values("id").groupby("key", dropna=False).x.transform("size")
    )


def test_map_values_returns_null_for_unmapped_codes(frame):
    assert values(
        frame("code int", [0, 5, None]), joins.map_values("code", {0: "zero"})
    ) == ["zero", None, None]


def test_sum_over_batches_tree_aggregates_partial_sums(spark, any_size):
    def summarize(batch):
        return [np.array([len(batch), batch["id"].to_numpy().sum()])]

    assert sum_over_batches(spark.range(100, numPartitions=7), summarize)[
        0
    ].tolist() == [100, 4950]
    assert sum_over_batches(spark.range(0), summarize) is None


def test_join_one_to_many_emits_each_matching_pair_once(frame, any_size):
    left_rows = [("hot", 0)] * 20 + [
        ("hot", 1),
        ("rare", 2),
        ("unlisted", 3),
        (None, 4),
    ]
    right_rows = [
        ("hot", "x"),
        ("hot", "y"),
        ("hot", "y"),
        ("rare", "z"),
        ("unasked", "z"),
        (None, "z"),
    ]
    joined = joins.join_one_to_many(
        frame("key string, n int", left_rows),
        frame("key string, entry string", right_rows),
        ["key"],
    )
    expected = [
        (key, n, entry)
        for key, n in left_rows
        for right_key, entry in right_rows
        if key and key == right_key
    ]
    assert joined.columns == ["key", "n", "entry"] and rows(joined) == sorted(expected)


def test_large_one_to_many_join_distributes_hot_key_duplicates_across_partitions(
    frame, as_if_large
):
    joined = joins.join_one_to_many(
        frame("key string", ["hot"] * 400), frame("key string", ["hot"]), ["key"]
    )
    partition_sizes = [
        size for _, size in rows(joined.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 160
