import numpy as np
import pytest
from pyspark.sql.functions import col
from datalathe.models.forests import (
    ForestSetting,
    fit_forest_regressors,
    forest_predictions,
)
from datalathe.operators.inference import apply_model
from datalathe.sources.writers import load_model, save_model
from tests.helpers import make_train_test_split, values


def test_deep_forest_outperforms_shallow_forest_on_test_set(frame):
    features = np.random.default_rng(0).uniform(-2, 2, (1200, 3))
    features[::3] = 1
    target = np.sin(2 * features[:, 0]) * 5 + features[:, 1] ** 2
    predictions = forest_predictions(
        *make_train_test_split(frame, features, target),
        [ForestSetting(10, 1), ForestSetting(20)]
    ).toPandas()
    rmse = (
        np.square(predictions.label - predictions.prediction)
        .groupby(predictions.setting)
        .mean()
        ** 0.5
    )
    assert (
        len(predictions) == 600
        and rmse[1] < 0.25 * target.std() < rmse[0] < target.std()
    )


def test_tree_sharing_does_not_change_smaller_forest_predictions(frame):
    features = np.random.default_rng(0).uniform(-2, 2, (200, 2))
    small_setting = ForestSetting(5, 2)
    split = make_train_test_split(frame, features, features.prod(axis=1))
    standalone, shared = (
        forest_predictions(*split, grid).toPandas()
        for grid in ([small_setting], [small_setting, ForestSetting(9, 2)])
    )
    shared = shared.pivot(index="row_id", columns="setting", values="prediction")
    assert (
        list(standalone.sort_values("row_id").prediction)
        == list(shared[0])
        != list(shared[1])
    )


@pytest.mark.parametrize(("n_rows", "most_groves"), [(400, 3), (4000, 6)])
def test_forest_keeps_all_trees_within_node_budget_as_data_grows(
    frame, n_rows, most_groves
):
    features = np.random.default_rng(0).uniform(-2, 2, (n_rows, 3))
    target = np.sin(2 * features[:, 0]) * 5 + features[:, 1] ** 2
    scored_df, (forest,) = fit_forest_regressors(
        *make_train_test_split(frame, features, target),
        [ForestSetting(6)],
        node_budget=1500
    )
    assert forest.trees == 6 and 1 < len(forest.groves) <= most_groves
    assert all(
        300 * subforest.trees < subforest.nodes <= 1500 for subforest in forest.groves
    )
    assert (
        np.std(values(scored_df, col("label") - col("prediction"))) < target.std() / 3
    )


def test_loaded_forest_matches_fit_time_predictions(spark, frame, tmp_path):
    features = np.random.default_rng(0).uniform(-2, 2, (200, 2))
    train, test = make_train_test_split(frame, features, features.prod(axis=1))
    scored_df, (forest,) = fit_forest_regressors(
        train, test, [ForestSetting(5)], node_budget=800
    )
    save_model(spark, forest, str(tmp_path))
    loaded, _ = load_model(spark, str(tmp_path))
    assert len(loaded.groves) > 1 and all(
        subforest.path.startswith(str(tmp_path)) for subforest in loaded.groves
    )
    predictions = [
        values(df.orderBy("row_id"), "prediction")
        for df in (loaded.transform(test), scored_df)
    ]
    np.testing.assert_allclose(*predictions)


def test_external_model_receives_arrays_in_bounded_batches(frame):
    def load_stub_model():
        return lambda batch: [float(image.sum() + len(batch)) for image in batch]

    images = frame("pixels array<int>", [[n, n] for n in range(5)]).coalesce(1)
    assert values(
        images, apply_model("pixels", load_stub_model, "double", batch_size=2)
    ) == [2, 4, 6, 8, 9]
