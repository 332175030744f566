import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from datalathe.operators import encoding, splits
from tests.helpers import NAN, rows, values


def test_scalers_use_only_training_statistics(frame):
    train = frame(
        "x double, flat double", [(x, 0.1) for x in (0.0, 2.0, 4.0, 6.0, 8.0, NAN)]
    )
    test = frame("x double, flat double", [(12.0, 1.1), (NAN, 0.1)])
    assert rows(encoding.standard_scale(test, ["x", "flat"], train)) == [
        (None, 0),
        pytest.approx((8**0.5, 1)),
    ]
    assert rows(encoding.robust_scale(test, ["x", "flat"], train)) == [
        (None, 0),
        pytest.approx((2, 1)),
    ]


def test_quantile_tiers_include_upper_bound(frame):
    tiers = encoding.quantile_tiers(
        frame("x double", [1.0, 2.0, 3.0, 4.0, None]), "x", ["low", "mid", "high"]
    )
    assert values(tiers, "tier") == ["low", "low", "mid", "high", None]
    with pytest.raises(ValueError, match="too many equal values"):
        encoding.quantile_tiers(
            frame("x double", [1.0, 1.0, 1.0, 2.0]), "x", ["low", "mid", "high"]
        )


def test_label_encoding_round_trips_and_maps_unseen_values_to_null(frame):
    codes = encoding.fit_label_codes(
        frame("name string", ["pear", "fig", None, "pear"]), "name"
    )
    encoded = encoding.label_encode(
        frame("name string", ["pear", "plum"]), "name", codes
    )
    assert rows(encoded) == [("pear", 1), ("plum", None)]
    assert rows(encoding.label_decode(encoded.drop("name"), "name", codes)) == [
        (None, None),
        (1, "pear"),
    ]


def test_dense_and_sparse_encodings_match(frame):
    schema = "id int, x double, empty double, kind string"
    train = frame(
        schema,
        [
            (1, 1.0, None, "b"),
            (2, 2.0, None, "a"),
            (3, 9.0, None, None),
            (4, None, None, None),
        ],
    )
    test = frame(schema, [(5, NAN, 1.0, None), (6, 9.0, 1.0, "unseen")])
    statistics = encoding.fit_preprocessor(train, ["x", "empty"], ["kind"])
    low, high = (np.array([2, 9]) - 3.5) / np.std([1, 2, 9, 2])
    vectors = values(
        encoding.Preprocessor.from_table(statistics).transform(test).orderBy("id"),
        "features",
    )
    dense = [vector.toArray() for vector in vectors]
    np.testing.assert_allclose(dense, [[low, 1, 0], [high, 0, 0]])
    sparse = rows(encoding.encode_long(test, statistics, ["id"]))
    assert sparse == [
        (5, "kind=a", 1),
        (5, "x", pytest.approx(low)),
        (6, "x", pytest.approx(high)),
    ]


def test_saved_pipeline_matches_preprocessor_output(spark, frame, tmp_path):
    schema = "id int, x double, kind string, lone string"
    special_chars = "it's \\ ${a} __THIS__"
    train = frame(
        schema,
        [
            (1, -1e-7, special_chars, "a"),
            (2, 2.0, special_chars, "a"),
            (3, 9.0, "", None),
            (4, None, None, "a"),
        ],
    )
    test = train.union(frame(schema, [(5, NAN, "unseen", "b")]))
    preprocessor = encoding.Preprocessor.from_table(
        encoding.fit_preprocessor(train, ["x"], ["kind", "lone"])
    )
    preprocessor.pipeline(spark).save(str(tmp_path / "encoding"))
    encoded = (
        model.transform(test)
        for model in (preprocessor, PipelineModel.load(str(tmp_path / "encoding")))
    )
    expected, actual = (
        df.withColumn("features", vector_to_array(df.features)) for df in encoded
    )
    assert actual.columns == expected.columns and rows(actual.drop("x")) == rows(
        expected.drop("x")
    )


@pytest.mark.parametrize(("n", "train"), [(0, 0), (1, 1), (4, 3), (35, 28)])
def test_ordered_split_sizes(spark, n, train):
    split_df, bounds = splits.ordered_split(spark.range(n), ["id"])
    assert bounds == (train, n) and sorted(
        values(split_df.filter("subset = 'train'"), "id")
    ) == list(range(train))


def test_date_holdout_drops_warm_up_and_post_validation_rows(frame):
    days = [dt.date(2020, 1, day) for day in range(1, 7)]
    split_df = splits.date_holdout(
        frame("day date", days), "day", days[1], days[3], days[4]
    )
    assert values(split_df, "subset") == ["train", "train", "valid", "valid"]


def test_expanding_split_bounds_end_at_last_row():
    assert splits.expanding_split_bounds(22) == [(7, 12), (12, 17), (17, 22)]
    assert splits.expanding_split_bounds(10) == [(4, 7), (7, 10)]
    assert splits.expanding_split_bounds(2) == []


def test_stratified_folds_are_balanced_and_independent_of_row_order(frame, as_if_large):
    records = [(n, "rare" if n % 10 == 0 else "common") for n in range(103)]
    forward, backward = (
        rows(
            splits.stratified_folds(
                frame("id int, label string", input_rows), "label", "id"
            )
        )
        for input_rows in (records, records[::-1])
    )
    assert forward == backward
    assert sorted(Counter(row[1:] for row in forward).values()) == [
        2,
        2,
        2,
        2,
        3,
        18,
        18,
        18,
        19,
        19,
    ]
