import numpy as np
import pytest

from datalathe.llm import jobs
from datalathe.llm.language import LanguageModel, build_codebook
from datalathe.llm.quality import QualityModel
from datalathe.llm.saving import load_model, save_model
from datalathe.llm.tables import SCHEMAS
from datalathe.llm.toxicity import ToxicityModel
from datalathe.llm.whitening import Whitening

MODELS = [
    LanguageModel(
        ("de", "ελ", "en"),
        build_codebook(3),
        np.full((8, 3), 0.1, np.float32),
        np.ones((3, 3)),
    ),
    ToxicityModel(
        np.array([1, 2**64 - 1], np.uint64),
        np.linspace(-7, 1, 9),
        (-3.0, np.float64(1 / 3), 0.0),
    ),
    QualityModel(np.arange(3.0), np.array([-1.0, 0.5]), np.linspace(-1, 1, 7)),
    Whitening(np.int64(3), (10**30 + 1, -5), np.zeros((0, 2)), np.zeros(0), 0.1),
]


@pytest.mark.parametrize("model", MODELS, ids=lambda model: type(model).__name__)
def test_model_round_trips_exactly(spark, tmp_path, model):
    save_model(spark, model, str(tmp_path))
    for name, loaded_value in vars(
        load_model(spark, type(model), str(tmp_path))
    ).items():
        if isinstance(loaded_value, np.ndarray):
            np.testing.assert_array_equal(
                loaded_value, getattr(model, name), strict=True
            )
        else:
            assert loaded_value == getattr(model, name)


def test_load_raises_on_missing_model_or_type_mismatch(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, LanguageModel, str(tmp_path))
    for model in MODELS[:2]:
        save_model(spark, model, str(tmp_path))
    with pytest.raises(ValueError, match="is no LanguageModel"):
        load_model(spark, LanguageModel, str(tmp_path))


def test_saved_whitening_model_projects_new_batch_into_same_space(
    spark, frame, tmp_path
):
    embeddings = list(enumerate(np.random.default_rng(0).normal(size=(40, 4)).tolist()))
    for name, records in {
        "corpus": embeddings,
        "later": [embeddings[7], (98, None), (99, [1.0])],
    }.items():
        frame(SCHEMAS["embeddings"], records).write.parquet(
            f"{tmp_path}/{name}/embeddings.parquet"
        )
    whitened_corpus = jobs.whitened_embeddings(
        spark, f"{tmp_path}/corpus", 3, 1000, f"{tmp_path}/model"
    )
    (actual,) = jobs.whiten_by_saved_fit(
        spark, f"{tmp_path}/later", f"{tmp_path}/model"
    ).collect()
    expected = whitened_corpus.filter("vec_id = 7").first()
    assert len(actual.whitened) == 3 and actual.whitened == pytest.approx(
        expected.whitened, abs=1e-12
    )
    assert actual.deviation == expected.deviation
