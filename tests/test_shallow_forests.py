import numpy as np
import pytest

from datalathe.models import forests, shallow_forests
from datalathe.models.forests import ForestSetting, fit_forest_regressors
from datalathe.runtime import checkpoint
from datalathe.sources.writers import load_model, save_model
from tests.helpers import make_train_test_split, values


def test_shallow_forest_on_large_table_skips_mllib_fit_and_round_trips(
    spark, frame, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        forests,
        "grow_groves",
        lambda *_: pytest.fail("Every row was counted for every tree."),
    )
    monkeypatch.setattr(forests, "HISTOGRAM_ROWS", 300)
    monkeypatch.setattr(shallow_forests, "GROVE_ENTRIES", 800)
    features = np.random.default_rng(0).uniform(-2, 2, (400, 2))
    train, test = make_train_test_split(frame, features, features[:, 0])
    scored_df, (forest,) = fit_forest_regressors(train, test, [ForestSetting(5, 3)])
    save_model(spark, forest, str(tmp_path))
    rescored_df = load_model(spark, str(tmp_path))[0].transform(test)
    fit_predictions, loaded_predictions = (
        values(df.orderBy("row_id"), "prediction") for df in (scored_df, rescored_df)
    )
    assert [subforest.trees for subforest in forest.groves] == [
        3,
        2,
    ] and loaded_predictions == pytest.approx(fit_predictions)
    assert np.std(fit_predictions - features[::4, 0]) < 0.2
